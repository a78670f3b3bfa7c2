WITH RECURSIVE entries AS (
    SELECT person_id, unnest(contacts) AS entry FROM persons
), held AS (
    SELECT person_id, regexp_replace(entry.phone, '[^0-9]', '', 'g') AS contact
    FROM entries WHERE regexp_matches(entry.phone, '[1-9]')
    UNION
    SELECT person_id, lower(trim(entry.email, ' ')) FROM entries WHERE contains(entry.email, '@')
), reached AS (
    SELECT person_id, person_id AS member FROM persons
    UNION
    SELECT r.person_id, other.person_id
    FROM reached r JOIN held own ON own.person_id = r.member JOIN held other USING (contact)
)
SELECT person_id, min(member) AS household_id, count(*) AS household_size FROM reached GROUP BY person_id
