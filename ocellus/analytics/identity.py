"""Entity resolution: duplicate person detection and household grouping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from ocellus.functions.text import normalize_text, is_usable_email, is_usable_phone
from ocellus.operators.components import connected_components
from ocellus.operators.joins import lookup_join
from ocellus.operators.near_text import near_text_pairs
from ocellus.operators.relational import union_by_name
from ocellus.sources.exports import Source, open_store
from ocellus.sources.scratch import materialize


def duplicate_person_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Return pairs of persons with the same birth date and zip whose names are within an edit distance of 2.

    Name matching is case-insensitive. ``same_street`` provides extra evidence when reviewing a merge.
    """
    persons = _add_normalized_name(open_store(spark, source)["person"])
    records = persons.select(
        "dob", "zip", "text", struct("person_id", "street").alias("record")
    )
    return near_text_pairs(records, ["dob", "zip"]).select(
        col("a.person_id").alias("person_a"),
        col("b.person_id").alias("person_b"),
        col("distance").alias("name_distance"),
        coalesce(col("a.street") == col("b.street"), lit(False)).alias("same_street"),
    )


def group_duplicate_persons(persons: DataFrame) -> DataFrame:
    """Map each ``person_id`` to the ``lowest`` id in its connected component of same-street duplicate candidates."""
    blocking_key = ["dob", "zip", "street"]
    records = (
        _add_normalized_name(persons)
        .filter("street IS NOT NULL")
        .select("person_id", *blocking_key, "text")
    )
    # Link exact duplicates to one representative, so only representatives need fuzzy matching.
    representatives = materialize(
        records.groupBy(*blocking_key, "text").agg(F.min("person_id").alias("record"))
    )
    exact_edges = (
        lookup_join(records, representatives, [*blocking_key, "text"])
        .selectExpr("record AS a", "person_id AS b")
        .filter("a != b")
    )
    members = materialize(
        connected_components(
            union_by_name([exact_edges, near_text_pairs(representatives, blocking_key)])
        )
    )
    canonical_ids = members.groupBy("component").agg(F.min("node").alias("lowest"))
    return lookup_join(members, canonical_ids, "component").select(
        col("node").alias("person_id"), "lowest"
    )


def _add_normalized_name(persons: DataFrame) -> DataFrame:
    complete_records = persons.dropna(subset=["f_name", "l_name", "dob", "zip"])
    return complete_records.withColumn(
        "text", lower(concat_ws(" ", "f_name", "l_name"))
    )


def contact_households(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each person to a household, the connected component formed by shared phones or emails.

    The household id is its lowest person id. Punctuation in phones and case in emails are
    ignored, and placeholder values are excluded.
    """
    store = open_store(spark, source)
    phone = when(is_usable_phone(col("phone")), regexp_replace("phone", "[^0-9]+", ""))
    email = when(is_usable_email(col("email")), normalize_text("email"))
    contacts = (
        store["person_contact"]
        .select("person_id", explode(array(phone, email)).alias("contact"))
        .dropna()
    )

    # Linking to one representative per contact gives the same components as linking all pairs.
    id_bounds = contacts.groupBy("contact").agg(
        F.min("person_id").alias("a"), F.max("person_id").alias("last")
    )
    edges = (
        lookup_join(contacts, id_bounds.filter("a < last"), "contact")
        .selectExpr("a", "person_id AS b")
        .filter("a != b")
    )
    members = materialize(connected_components(edges)).withColumnRenamed(
        "node", "person_id"
    )
    households = members.groupBy("component").agg(
        F.min("person_id").alias("lowest"), count("*").alias("size")
    )
    return (
        store["person"]
        .join(lookup_join(members, households, "component"), "person_id", "left")
        .select(
            "person_id",
            coalesce("lowest", "person_id").alias("household_id"),
            coalesce("size", lit(1)).alias("household_size"),
        )
    )
