SELECT warr_no, period, if(length(digits) BETWEEN 1 AND 9, digits, NULL)::BIGINT AS months
FROM (SELECT *, regexp_extract(period, '\d+') AS digits FROM warranties)
