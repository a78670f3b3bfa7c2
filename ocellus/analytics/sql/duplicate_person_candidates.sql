WITH named AS (SELECT person_id, dob, zip, street, lower(f_name || ' ' || l_name) AS name FROM persons),
-- levenshtein counts bytes here, so the letters of each pair are first mapped to single bytes.
spelt AS (
    SELECT a, b, list_distinct(string_split(a.name || b.name, '')) AS letters,
           array_to_string(letters, '') AS wide,
           array_to_string([chr(code::INT) FOR code IN generate_series(1, len(letters))], '') AS narrow
    FROM named a JOIN named b USING (dob, zip)
    WHERE a.person_id < b.person_id
)
SELECT a.person_id AS person_a, b.person_id AS person_b,
       levenshtein(translate(a.name, wide, narrow), translate(b.name, wide, narrow))::INT AS name_distance,
       coalesce(a.street = b.street, false) AS same_street
FROM spelt
WHERE name_distance <= 2
