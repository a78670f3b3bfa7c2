SELECT person_id, entry.phone, entry.email
FROM (SELECT person_id, unnest(contacts) AS entry FROM persons)
WHERE entry.phone IS NULL OR regexp_matches(entry.phone, '[1-9]') OR contains(entry.email, '@')
