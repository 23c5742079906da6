-- Care-of name and delivery line of each owner's latest address.
WITH o AS (
    SELECT * FROM owner_version
    QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
), l AS (
    SELECT OwnerKey, Address1, nullif(trim(Address1), '') AS a1, nullif(trim(Address2), '') AS a2,
           nullif(trim(Address3), '') AS a3, nullif(trim(Attention), '') AS att, trim(PostalCode) AS pc
    FROM o
), f AS (
    SELECT *, coalesce(starts_with(a1, '%'), false) AS care_of,
           coalesce(regexp_matches(a1, '^[0-9]') OR starts_with(a1, 'PO BOX') OR starts_with(a1, 'BOX')
                    OR starts_with(a1, 'PMB') OR starts_with(a1, '#'), false) AS addr
    FROM l
)
SELECT OwnerKey AS owner_id,
       CASE WHEN att IS NOT NULL THEN att WHEN care_of OR NOT addr THEN a1 END AS secondary_name,
       nullif(CASE WHEN care_of THEN CASE WHEN coalesce(starts_with(a2, '#'), false) THEN concat_ws(' ', a3, a2) ELSE concat_ws(' ', a2, a3) END
                   WHEN coalesce(starts_with(a1, 'PMB'), false) THEN concat_ws(' ', a1, a2, a3)
                   ELSE concat_ws(' ', coalesce(a2, a1), a3) END, '') AS delivery_line,
       CASE WHEN regexp_full_match(pc, '[0-9]{9}') THEN substr(pc, 1, 5) || '-' || substr(pc, 6, 4) ELSE pc END AS postal_code,
       att IS NOT NULL OR coalesce(contains(Address1, '%'), false) OR (a2 IS NOT NULL AND coalesce(regexp_matches(a1, '^[A-Za-z]'), false)) AS touched
FROM f
