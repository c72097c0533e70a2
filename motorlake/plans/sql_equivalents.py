"""Plain SQL statements of what the reports and checks return.

They run on any engine with standard SQL over tables named ``car_data`` and
``consumer_data`` and join the pairs directly, without the eager
aggregation the Spark jobs use, so comparing the two checks that rewrite.
Integer sums are cast to BIGINT; NULL order and tie-breakers are explicit.
"""

SALES_TABLE_SQL = """
SELECT "Id", "Country", "Make", "Model", "Year", "Review_Score", "Sales_Volume" FROM consumer_data
"""

SALES_BY_COUNTRY_MODEL_SQL = """
SELECT "Country", "Make", "Model", CAST(SUM("Sales_Volume") AS BIGINT) AS total_cars
FROM consumer_data
GROUP BY "Country", "Make", "Model"
"""

SALES_BY_COUNTRY_MODEL_YEAR_SQL = """
SELECT "Country", "Make", "Model", "Year", CAST(SUM("Sales_Volume") AS BIGINT) AS total_cars
FROM consumer_data
GROUP BY "Country", "Make", "Model", "Year"
"""

COUNTRY_RANK_PER_MODEL_SQL = """
WITH totals AS (
  SELECT "Country", "Make", "Model", CAST(SUM("Sales_Volume") AS BIGINT) AS sv
  FROM consumer_data GROUP BY "Country", "Make", "Model"
)
SELECT "Country", "Make", "Model", sv,
       CAST(ROW_NUMBER() OVER (PARTITION BY "Make", "Model"
                               ORDER BY sv DESC NULLS FIRST, "Country" ASC NULLS LAST) AS BIGINT)
         AS rank_in_model
FROM totals
"""

SALES_CATALOGUE_PAIRS_SQL = """
SELECT s."Id" AS sales_id, c."Id" AS car_id, s."Country", s."Make", s."Model",
       s."Year" AS sales_year, s."Review_Score", s."Sales_Volume",
       c."Year" AS car_year, c."Price", c."Engine_Type"
FROM consumer_data AS s
JOIN car_data AS c ON s."Make" = c."Make" AND s."Model" = c."Model"
"""

PRIMARY_KEY_VIOLATIONS_SQL = """
SELECT 'car_data' AS table_name, "Id", COUNT(*) AS occurrences
FROM car_data GROUP BY "Id" HAVING "Id" IS NULL OR COUNT(*) > 1
UNION ALL
SELECT 'consumer_data' AS table_name, "Id", COUNT(*) AS occurrences
FROM consumer_data GROUP BY "Id" HAVING "Id" IS NULL OR COUNT(*) > 1
"""

REPEATED_LOAD_ROWS_SQL = """
WITH c AS (
  SELECT "Id", MIN("Id") OVER (PARTITION BY "Make", "Model", "Year", "Price", "Engine_Type")
           AS first_id
  FROM car_data
), s AS (
  SELECT "Id", MIN("Id") OVER (PARTITION BY "Country", "Make", "Model", "Year", "Review_Score",
                                            "Sales_Volume") AS first_id
  FROM consumer_data
)
SELECT 'car_data' AS table_name, "Id", first_id FROM c WHERE "Id" <> first_id
UNION ALL
SELECT 'consumer_data' AS table_name, "Id", first_id FROM s WHERE "Id" <> first_id
"""

SALES_WITHOUT_CATALOGUE_MATCH_SQL = """
SELECT s."Make", s."Model", COUNT(*) AS sales_rows,
       CAST(SUM(s."Sales_Volume") AS BIGINT) AS total_volume
FROM consumer_data AS s
WHERE NOT EXISTS (SELECT 1 FROM car_data AS c WHERE c."Make" = s."Make" AND c."Model" = s."Model")
GROUP BY s."Make", s."Model"
"""

JOIN_FANOUT_BY_MODEL_SQL = """
WITH c AS (
  SELECT "Make", "Model", COUNT(*) AS n FROM car_data
  WHERE "Make" IS NOT NULL AND "Model" IS NOT NULL GROUP BY "Make", "Model"
), s AS (
  SELECT "Make", "Model", COUNT(*) AS n FROM consumer_data
  WHERE "Make" IS NOT NULL AND "Model" IS NOT NULL GROUP BY "Make", "Model"
)
SELECT c."Make", c."Model", c.n AS catalogue_rows, s.n AS sales_rows, c.n * s.n AS joined_rows
FROM c JOIN s ON c."Make" = s."Make" AND c."Model" = s."Model"
"""


def _profile_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = [
        f"SELECT '{table}' AS table_name, CAST({i} AS INTEGER) AS position, "
        f"'{name}' AS column_name, '{type_name}' AS data_type, COUNT(*) AS rows, "
        f'COUNT("{name}") AS non_null FROM {table}'
        for i, (name, type_name) in enumerate(columns, start=1)
    ]
    return "\nUNION ALL\n".join(parts)


PROFILE_TABLE_COLUMNS_SQL = (
    _profile_sql("car_data", [("Id", "BIGINT"), ("Make", "STRING"), ("Model", "STRING"),
                              ("Year", "INT"), ("Price", "INT"), ("Engine_Type", "STRING")])
    + "\nUNION ALL\n"
    + _profile_sql("consumer_data", [("Id", "BIGINT"), ("Country", "STRING"), ("Make", "STRING"),
                                     ("Model", "STRING"), ("Year", "INT"),
                                     ("Review_Score", "DOUBLE"), ("Sales_Volume", "INT")])
)


def _describe_sql(table: str, column: str) -> str:
    v = f'CAST("{column}" AS DOUBLE)'
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT({v}) AS count, "
        f"AVG({v}) AS mean, STDDEV_SAMP({v}) AS std, MIN({v}) AS min, "
        f"QUANTILE_CONT({v}, 0.25) AS p25, QUANTILE_CONT({v}, 0.5) AS p50, "
        f"QUANTILE_CONT({v}, 0.75) AS p75, MAX({v}) AS max FROM {table}"
    )


DESCRIBE_NUMERIC_COLUMNS_SQL = "\nUNION ALL\n".join(
    _describe_sql(t, c)
    for t, cols in [("car_data", ["Year", "Price"]),
                    ("consumer_data", ["Year", "Review_Score", "Sales_Volume"])]
    for c in cols
)

ENGINE_SHARE_BY_COUNTRY_SQL = """
WITH t AS (
  SELECT consumer_data."Country" AS "Country", car_data."Engine_Type" AS "Engine_Type",
         CAST(SUM(consumer_data."Sales_Volume") AS BIGINT) AS total
  FROM car_data
  JOIN consumer_data ON car_data."Make" = consumer_data."Make"
                    AND car_data."Model" = consumer_data."Model"
  GROUP BY consumer_data."Country", car_data."Engine_Type"
)
SELECT "Country", "Engine_Type", total,
       CAST(total AS DOUBLE) / CAST(NULLIF(SUM(total) OVER (PARTITION BY "Country"), 0) AS DOUBLE)
         AS share
FROM t
"""

LATE_SALES_ROWS_SQL = """
WITH w AS (
  SELECT "Id", "Year",
         MAX("Year") OVER (ORDER BY "Id" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           AS newest_before
  FROM consumer_data
), firsts AS (
  SELECT "Year", MIN("Id") AS first_id FROM consumer_data WHERE "Year" IS NOT NULL GROUP BY "Year"
)
SELECT w."Id", w."Year",
       (SELECT MIN(f.first_id) FROM firsts AS f WHERE f."Year" > w."Year") AS first_newer_id
FROM w
WHERE w."Year" < w.newest_before
"""

ENGINE_MIX_BY_MODEL_SQL = """
WITH t AS (
  SELECT c."Make", c."Model", c."Engine_Type", COUNT(DISTINCT c."Id") AS catalogue_rows,
         CAST(SUM(s."Sales_Volume") AS BIGINT) AS joined_volume
  FROM car_data AS c
  JOIN consumer_data AS s ON c."Make" = s."Make" AND c."Model" = s."Model"
  GROUP BY c."Make", c."Model", c."Engine_Type"
)
SELECT "Make", "Model", "Engine_Type", catalogue_rows, joined_volume,
       CAST(joined_volume AS DOUBLE)
         / CAST(NULLIF(SUM(joined_volume) OVER (PARTITION BY "Make", "Model"), 0) AS DOUBLE) AS share
FROM t
"""

COUNTRY_NAME_VARIANTS_SQL = """
WITH v AS (
  SELECT "Country", COUNT(*) AS rows,
         REGEXP_REPLACE(UPPER(NFC_NORMALIZE("Country")), '[^\\p{L}\\p{M}\\p{N}]', '', 'g') AS variant_key
  FROM consumer_data WHERE "Country" IS NOT NULL GROUP BY "Country"
)
SELECT variant_key, "Country", rows FROM v
WHERE variant_key <> '' AND variant_key IN (SELECT variant_key FROM v GROUP BY variant_key HAVING COUNT(*) > 1)
"""

MAKE_NAME_VARIANTS_SQL = """
WITH c AS (SELECT "Make", COUNT(*) AS n FROM car_data WHERE "Make" IS NOT NULL GROUP BY "Make"),
s AS (SELECT "Make", COUNT(*) AS n FROM consumer_data WHERE "Make" IS NOT NULL GROUP BY "Make"),
v AS (
  SELECT COALESCE(c."Make", s."Make") AS "Make", COALESCE(c.n, 0) AS catalogue_rows,
         COALESCE(s.n, 0) AS sales_rows,
         UPPER(NFC_NORMALIZE(COALESCE(c."Make", s."Make"))) AS variant_key
  FROM c FULL OUTER JOIN s ON c."Make" = s."Make"
)
SELECT variant_key, "Make", catalogue_rows, sales_rows FROM v
WHERE variant_key IN (SELECT variant_key FROM v GROUP BY variant_key HAVING COUNT(*) > 1)
"""

UNIFIED_SALES_SQL = """
WITH v AS (
  SELECT kind, value, COUNT(*) AS n, REGEXP_REPLACE(NFC_NORMALIZE(LOWER(value)), '[^\\p{L}\\p{M}\\p{N}]', '', 'g') AS name
  FROM (SELECT 'Country' AS kind, "Country" AS value FROM consumer_data
        UNION ALL SELECT 'Make', "Make" FROM consumer_data
        UNION ALL SELECT 'Make', "Make" FROM car_data)
  WHERE value IS NOT NULL GROUP BY ALL
),
best AS (
  SELECT kind, value, FIRST_VALUE(value) OVER (PARTITION BY kind, name ORDER BY n DESC, value) AS preferred
  FROM v WHERE name <> ''
)
SELECT s."Id", COALESCE(c.preferred, s."Country") AS "Country", COALESCE(m.preferred, s."Make") AS "Make",
       s."Model", s."Year", s."Review_Score", s."Sales_Volume"
FROM consumer_data AS s
LEFT JOIN best AS c ON c.kind = 'Country' AND c.value = s."Country"
LEFT JOIN best AS m ON m.kind = 'Make' AND m.value = s."Make"
"""

REPEATED_UPLOADS_SQL = """
WITH content AS (
  SELECT file_id, LIST(REGEXP_REPLACE(line, '\\r$', '') ORDER BY line_no) AS lines FROM csv_lines GROUP BY file_id
),
f AS (
  SELECT f.file_id, target_table, column_list, lines, uploaded_at,
         CAST(LEN(LIST_FILTER(lines[2:], lambda x: x <> '')) AS BIGINT) AS data_rows
  FROM csv_files AS f JOIN content AS c ON f.file_id = c.file_id
),
ranked AS (
  SELECT file_id, data_rows, FIRST_VALUE(file_id) OVER (
           PARTITION BY target_table, column_list, lines ORDER BY uploaded_at, file_id) AS first_file_id
  FROM f WHERE data_rows > 0
)
SELECT file_id, first_file_id, data_rows FROM ranked WHERE file_id <> first_file_id
"""

ELECTRIC_LEAD_SQL = """
WITH y AS (
  SELECT s."Country", s."Year",
         COALESCE(SUM(s."Sales_Volume") FILTER (WHERE c."Engine_Type" = 'Electric'), 0)
           > COALESCE(SUM(s."Sales_Volume") FILTER (WHERE c."Engine_Type" = 'Thermal'), 0) AS leads
  FROM consumer_data AS s JOIN car_data AS c ON c."Make" = s."Make" AND c."Model" = s."Model"
  WHERE s."Year" IS NOT NULL GROUP BY s."Country", s."Year"
),
later AS (
  SELECT *, BOOL_AND(leads) OVER (PARTITION BY "Country" ORDER BY "Year" DESC) AS leads_on FROM y
)
SELECT "Country", MIN("Year") FILTER (WHERE leads) AS first_lead_year, MIN("Year") FILTER (WHERE leads_on) AS lead_since
FROM later GROUP BY "Country"
"""
