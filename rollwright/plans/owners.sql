-- One row per owner whose latest version is not deleted, with split names and a normalised country.
WITH o AS (
    SELECT * FROM owner_version
    QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
), n AS (
    SELECT *, trim(OwnerNameOne) AS nm,
           coalesce(upper(trim(ConfidentialOwner)) = 'T', false) AS conf,
           coalesce(upper(trim(Country)), '') IN ('', 'US', 'USA') AS domestic
    FROM o WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y'
)
SELECT OwnerKey AS owner_id,
       CASE WHEN conf THEN 'CONFIDENTIAL OWNER' ELSE nm END AS full_name,
       trim(split_part(nm, ',', 1)) AS last_name,
       trim(split_part(list_extract(string_split(nm, ','), -1), '&', 1)) AS first_name,
       CASE WHEN contains(nm, '&') THEN nullif(regexp_extract(list_extract(string_split(nm, '&'), -1), '^\s*(\S+)', 1), '') END AS spouse_first_name,
       conf AS confidential,
       CASE WHEN domestic THEN 'USA' ELSE trim(Country) END AS country,
       NOT domestic AS is_international
FROM n
