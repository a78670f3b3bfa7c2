WITH deleted AS (
    SELECT warr_no FROM change_log WHERE kind = 'delete_warranty' INTERSECT SELECT warr_no FROM warranties
)
SELECT * REPLACE (if(warr_no IN (FROM deleted), NULL, warr_no) AS warr_no) FROM buys_details
