"""DuckDB reference queries that compute the expected output of the property sales jobs from the input tables."""

DEDUP_ROW_NUMBER = """row_number() OVER (
    PARTITION BY parcel_id, property_address, sale_date, sale_price, legal_reference ORDER BY unique_id)"""

_FILLED_SALES = """(
    SELECT h.* REPLACE (coalesce(h.property_address, d.property_address) AS property_address),
           CASE WHEN h.property_address IS NULL THEN d.unique_id END AS donor_id
    FROM housing h LEFT JOIN (
        SELECT * FROM housing WHERE property_address IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY parcel_id ORDER BY unique_id) = 1
    ) d ON h.parcel_id = d.parcel_id)"""

_PARCEL_SELF_JOIN = "housing h JOIN housing s ON h.parcel_id = s.parcel_id AND h.unique_id <> s.unique_id"

HOUSING_CLEAN = f"""
WITH kept AS (
    SELECT *, strpos(property_address, ',') AS comma,
           string_split(replace(owner_address, '.', ','), ',') AS pieces
    FROM {_FILLED_SALES} QUALIFY {DEDUP_ROW_NUMBER} = 1)
SELECT unique_id, parcel_id, property_address, sale_date, sale_price, legal_reference,
       CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END AS sold_as_vacant,
       owner_address, CAST(sale_date AS DATE) AS sale_day,
       CASE WHEN comma > 0 THEN left(property_address, comma - 1) ELSE property_address END AS property_street,
       CASE WHEN comma > 0 THEN substr(property_address, comma + 1) END AS property_city,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-3], '') END AS owner_street,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-2], '') END AS owner_city,
       CASE WHEN len(pieces) <= 4 THEN nullif(pieces[-1], '') END AS owner_state
FROM kept"""

ADDRESS_FILL_MERGE = (
    f"SELECT unique_id, parcel_id, property_address, donor_id FROM {_FILLED_SALES}"
)

PARCEL_LOOKUP = "SELECT * FROM housing WHERE parcel_id = '00000 00 0 000.00'"

PARCEL_SIBLING_PAIRS = f"""
SELECT h.parcel_id, h.unique_id, s.unique_id AS sibling_id,
       h.owner_address, s.owner_address AS sibling_owner_address
FROM {_PARCEL_SELF_JOIN}"""

PARCEL_OWNER_AGREEMENT = f"""
SELECT h.parcel_id, count(DISTINCT h.unique_id) AS n_sales, count(DISTINCT h.owner_address) AS n_owners,
       CAST(count(*) FILTER (h.owner_address = s.owner_address) // 2 AS DECIMAL(38, 0)) AS agreeing_pairs,
       CAST(count(*) FILTER (h.owner_address <> s.owner_address) // 2 AS DECIMAL(38, 0)) AS differing_pairs
FROM {_PARCEL_SELF_JOIN} GROUP BY h.parcel_id"""

ADDRESS_FILL_PREVIEW = f"""
SELECT h.parcel_id, h.unique_id, s.unique_id AS sibling_id, s.property_address AS proposed_address
FROM {_PARCEL_SELF_JOIN} WHERE h.property_address IS NULL"""

ADDRESS_FILL_OFFERS = """
SELECT g.parcel_id, h.property_address AS proposed_address, count(h.unique_id) AS n_offers, n_missing
FROM (SELECT parcel_id, count(*) AS n_missing FROM housing
      WHERE parcel_id IS NOT NULL AND property_address IS NULL GROUP BY parcel_id) g
LEFT JOIN housing h ON h.parcel_id = g.parcel_id AND h.property_address IS NOT NULL GROUP BY ALL"""

REPEATED_OWNER_ADDRESSES = """
SELECT owner_address, count(*) AS n_sales FROM housing GROUP BY owner_address HAVING n_sales > 1"""

VACANCY_VALUE_COUNTS = """
SELECT 'raw' AS stage, sold_as_vacant, count(*) AS n_sales FROM housing GROUP BY ALL
UNION ALL
SELECT 'recoded', CASE sold_as_vacant WHEN 'Y' THEN 'Yes' WHEN 'N' THEN 'No' ELSE sold_as_vacant END,
       count(sold_as_vacant)
FROM housing GROUP BY ALL"""

DUPLICATE_SALES = (
    f"SELECT *, {DEDUP_ROW_NUMBER} AS row_num FROM housing QUALIFY row_num > 1"
)
