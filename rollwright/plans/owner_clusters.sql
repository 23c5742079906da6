-- Owners connected by equal names or equal mailing addresses, each with the lowest owner key it can reach.
WITH RECURSIVE latest AS (
    SELECT * FROM owner_version QUALIFY row_number() OVER (PARTITION BY OwnerKey ORDER BY cID DESC) = 1
), o AS (
    SELECT OwnerKey AS k, trim(regexp_replace(upper(coalesce(OwnerNameOne, '')), '\s+', ' ', 'g')) AS name,
           trim(regexp_replace(upper(coalesce(Address1, '')), '\s+', ' ', 'g')) AS a1,
           trim(regexp_replace(upper(coalesce(Address2, '')), '\s+', ' ', 'g')) AS a2,
           trim(regexp_replace(upper(coalesce(Address3, '')), '\s+', ' ', 'g')) AS a3,
           trim(regexp_replace(upper(coalesce(City, '')), '\s+', ' ', 'g')) AS city,
           trim(regexp_replace(upper(coalesce(State, '')), '\s+', ' ', 'g')) AS st,
           left(trim(regexp_replace(upper(coalesce(PostalCode, '')), '\s+', ' ', 'g')), 5) AS zip
    FROM latest WHERE coalesce(upper(trim(DeletedFlag)), '') <> 'Y'
), link AS (
    SELECT x.k AS a, y.k AS b FROM o x JOIN o y ON x.name = y.name AND x.name <> ''
    UNION
    SELECT x.k, y.k FROM o x JOIN o y ON x.a1 = y.a1 AND x.a2 = y.a2 AND x.a3 = y.a3 AND x.city = y.city AND x.st = y.st AND x.zip = y.zip
    WHERE x.a1 <> '' AND x.zip <> ''
), reach AS (
    SELECT k AS a, k AS b FROM o
    UNION
    SELECT reach.a, link.b FROM reach JOIN link ON link.a = reach.b
), cluster AS (
    SELECT a AS owner_key, min(b) AS cluster_id FROM reach GROUP BY a
)
SELECT owner_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM cluster
