"""Reference SQL for the report jobs, written for DuckDB over the same tables.

Each constant is a complete statement over views named like the input tables
(``raw_usage``, ``zip_grants``, ...). The test suite runs them next to the
Spark jobs and compares the rows; they state what a job returns in the most
direct SQL, without regard to scale.
"""

from __future__ import annotations

# The default run stamp of the jobs, as a SQL literal.
RUN_TS = "TIMESTAMP '2012-01-01 00:00:00'"

STAGED_CTE = f"""
staged AS (
  SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS period_date,
         {RUN_TS} AS ingestion_ts
  FROM raw_usage
  WHERE year IN (2010, 2011) AND month BETWEEN 4 AND 8
    AND zipcode IS NOT NULL AND mozip IS NOT NULL
)"""

CASCADE_CTE = STAGED_CTE + """,
m1 AS (SELECT year, month, mozip, quantile_cont(lusage, 0.5) AS m
       FROM staged WHERE lusage IS NOT NULL GROUP BY year, month, mozip),
m2 AS (SELECT zipcode, month, quantile_cont(lusage, 0.5) AS m
       FROM staged WHERE lusage IS NOT NULL GROUP BY zipcode, month),
m3 AS (SELECT quantile_cont(lusage, 0.5) AS m FROM staged),
filled AS (
  SELECT s.*, m1.m AS m1, m2.m AS m2, m3.m AS m3
  FROM staged s
  LEFT JOIN m1 ON s.year = m1.year AND s.month = m1.month AND s.mozip = m1.mozip
  LEFT JOIN m2 ON s.zipcode = m2.zipcode AND s.month = m2.month
  CROSS JOIN m3
),
curated AS (
  SELECT hh_id, year, month, zipcode, mozip, coalesce(lusage, m1, m2, m3) AS lusage,
         lusage1, lusage2, lusage3, lusage4, lusage5, lusage6, children,
         hhsize2, hhsize3, hhsize4, hhsize5plus, income2, income3, income4, income5,
         income6, income7, income8, income9, owner, size_sqft, period_date, ingestion_ts,
         lusage IS NULL AS was_imputed,
         CASE WHEN lusage IS NULL THEN 'median_by_mozip_zipcode_month' END AS impute_strategy
  FROM filled
)"""

STAGE_USAGE_STRICT = "WITH" + STAGED_CTE + "\nSELECT * FROM staged"

STAGE_USAGE_PERMISSIVE = """
SELECT *, CASE WHEN year IS NOT NULL AND month BETWEEN 1 AND 12
               THEN make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) END AS period_date
FROM raw_usage"""

STAGING_REJECTS = """
SELECT * FROM (
  SELECT *, CASE WHEN year IS NULL OR year NOT IN (2010, 2011) THEN 'bad_year'
                 WHEN month IS NULL OR month NOT BETWEEN 4 AND 8 THEN 'bad_month'
                 WHEN zipcode IS NULL THEN 'no_zipcode'
                 WHEN mozip IS NULL THEN 'no_mozip' END AS reason
  FROM raw_usage) t
WHERE reason IS NOT NULL"""

COLUMN_SCAN = "SELECT hh_id, year, month, zipcode, lusage FROM raw_usage"

COMPLETE_PAIRS = "WITH" + STAGED_CTE + """
SELECT hh_id, year, month, lusage, lusage1 FROM staged
WHERE lusage IS NOT NULL AND lusage1 IS NOT NULL"""

LABELLED_ROWS = "WITH" + STAGED_CTE + """
SELECT hh_id, year, lusage AS label, lusage IS NOT NULL AS is_labelled, mozip, zipcode, month,
       size_sqft, children, owner, hhsize2, hhsize3, hhsize4, hhsize5plus, income2, income3,
       income4, income5, income6, income7, income8, income9,
       lusage1, lusage2, lusage3, lusage4, lusage5, lusage6
FROM staged"""


def _dq_suite(source: str) -> str:
    return f"""
SELECT count(*) AS n,
       count(*) FILTER (WHERE lusage IS NULL) AS miss_lusage,
       count(*) FILTER (WHERE children IS NULL) AS miss_children,
       count(*) FILTER (WHERE size_sqft IS NULL) AS miss_size,
       count(*) FILTER (WHERE month < 4 OR month > 8) AS bad_month,
       count(*) FILTER (WHERE year NOT IN (2010, 2011)) AS bad_year,
       count(*) FILTER (WHERE coalesce(CAST(hhsize2 AS BIGINT), 0) + coalesce(CAST(hhsize3 AS BIGINT), 0)
                            + coalesce(CAST(hhsize4 AS BIGINT), 0) + coalesce(CAST(hhsize5plus AS BIGINT), 0) > 1)
         AS bad_hhsize,
       count(*) FILTER (WHERE coalesce(CAST(income2 AS BIGINT), 0) + coalesce(CAST(income3 AS BIGINT), 0)
                            + coalesce(CAST(income4 AS BIGINT), 0) + coalesce(CAST(income5 AS BIGINT), 0)
                            + coalesce(CAST(income6 AS BIGINT), 0) + coalesce(CAST(income7 AS BIGINT), 0)
                            + coalesce(CAST(income8 AS BIGINT), 0) + coalesce(CAST(income9 AS BIGINT), 0) > 1)
         AS bad_income,
       min(lusage) AS min_lusage, max(lusage) AS max_lusage, avg(lusage) AS avg_lusage
FROM {source}"""


DQ_SUITE_STAGING = "WITH" + STAGED_CTE + _dq_suite("staged")
DQ_SUITE_RAW = _dq_suite("raw_usage")

EDA_SUMMARY = "WITH" + STAGED_CTE + """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE lusage IS NULL) AS miss_lusage,
       count(*) FILTER (WHERE size_sqft IS NULL) AS miss_size,
       count(*) FILTER (WHERE children IS NULL) AS miss_children
FROM staged"""

_RAW_NAMES = (
    "hh_id year month zipcode mozip lusage lusage1 lusage2 lusage3 lusage4 lusage5 lusage6 children "
    "hhsize2 hhsize3 hhsize4 hhsize5plus income2 income3 income4 income5 income6 income7 income8 "
    "income9 owner size_sqft"
).split()

MISSINGNESS_BY_COLUMN = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM raw_usage"
    for c in _RAW_NAMES
)

DQ_DUPLICATE_KEYS = """
SELECT hh_id, year, month, count(*) AS n,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_usage r2
         WHERE r2.hh_id = r.hh_id AND r2.year = r.year AND r2.month = r.month)) AS n_distinct
FROM raw_usage r
WHERE hh_id IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY hh_id, year, month
HAVING count(*) > 1"""

_HH = "coalesce(CAST(hhsize2 AS BIGINT),0)+coalesce(CAST(hhsize3 AS BIGINT),0)+coalesce(CAST(hhsize4 AS BIGINT),0)+coalesce(CAST(hhsize5plus AS BIGINT),0)"
_INC = "+".join(f"coalesce(CAST(income{i} AS BIGINT),0)" for i in range(2, 10))

ONE_HOT_VIOLATION_ROWS = "WITH" + STAGED_CTE + f"""
SELECT hh_id, year, month, zipcode, {_HH} AS n_hhsize, {_INC} AS n_income,
       {_HH} > 1 AS bad_hhsize, {_INC} > 1 AS bad_income
FROM staged WHERE {_HH} > 1 OR {_INC} > 1"""

REQUIRED_FIELD_VIOLATIONS = "WITH" + STAGED_CTE + """,
c AS (""" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_null FROM staged"
    for c in ["hh_id", "year", "month", "zipcode", "mozip", "period_date", "ingestion_ts"]
) + """)
SELECT column_name, n_null, (SELECT sum(n_null) FROM c) > 0 AS refuse FROM c"""

MOZIP_MONTH_MEDIANS = "WITH" + STAGED_CTE + """
SELECT year, month, mozip, quantile_cont(lusage, 0.5) AS median_lusage, count(lusage) AS n_observed
FROM staged GROUP BY year, month, mozip"""

ZIP_MONTH_MEDIANS = "WITH" + STAGED_CTE + """
SELECT zipcode, month, quantile_cont(lusage, 0.5) AS median_lusage, count(lusage) AS n_observed
FROM staged GROUP BY zipcode, month"""

GLOBAL_MEDIAN_EXACT = "WITH" + STAGED_CTE + """
SELECT quantile_cont(lusage, 0.5) AS median_lusage, count(lusage) AS n_observed FROM staged"""

MEDIAN_CASCADE_FILL = "WITH" + CASCADE_CTE + """
SELECT hh_id, year, month, zipcode, mozip, coalesce(lusage, m1, m2, m3) AS lusage,
       CAST(CASE WHEN lusage IS NOT NULL THEN 0 WHEN m1 IS NOT NULL THEN 1
                 WHEN m2 IS NOT NULL THEN 2 WHEN m3 IS NOT NULL THEN 3 END AS BIGINT) AS tier
FROM filled"""

CASCADE_TIER_COUNTS = "WITH" + CASCADE_CTE + """,
t AS (SELECT CASE WHEN lusage IS NOT NULL THEN 0 WHEN m1 IS NOT NULL THEN 1
                  WHEN m2 IS NOT NULL THEN 2 WHEN m3 IS NOT NULL THEN 3 END AS tier FROM filled)
SELECT CAST(g.tier AS BIGINT) AS tier, (SELECT count(*) FROM t WHERE t.tier = g.tier) AS n
FROM range(0, 4) g(tier) ORDER BY 1"""

MEDIAN_CURATED = "WITH" + CASCADE_CTE + "\nSELECT * FROM curated"

MONTHLY_USAGE = "WITH" + CASCADE_CTE + """
SELECT month, avg(lusage) AS avg_lusage, count(*) AS n FROM curated GROUP BY month ORDER BY month"""

MONTHLY_USAGE_BY_YEAR = "WITH" + CASCADE_CTE + """
SELECT year, month, avg(lusage) AS avg_lusage, count(*) AS n,
       count(*) FILTER (WHERE was_imputed) AS imputed_n
FROM curated GROUP BY year, month ORDER BY year, month"""

IMPUTED_BY_MONTH = "WITH" + CASCADE_CTE + """
SELECT month, count(*) AS n, count(*) FILTER (WHERE was_imputed) AS imputed_n
FROM curated GROUP BY month ORDER BY month"""


def _corr(y: str, x: str) -> str:
    # NULL below two pairs or at zero variance.
    return (
        f"CASE WHEN regr_sxx({y}, {x}) > 0 AND regr_syy({y}, {x}) > 0 "
        f"THEN regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})) END"
    )


LAG_CORRELATIONS = "WITH" + CASCADE_CTE + f"""
SELECT {_corr('lusage', 'lusage1')} AS corr_l1, {_corr('lusage', 'lusage2')} AS corr_l2,
       {_corr('lusage', 'lusage3')} AS corr_l3
FROM curated"""

LAG_CORRELATIONS_BY_MONTH = "WITH" + CASCADE_CTE + f"""
SELECT month, {_corr('lusage', 'lusage1')} AS corr_l1, {_corr('lusage', 'lusage2')} AS corr_l2,
       {_corr('lusage', 'lusage3')} AS corr_l3, count(*) AS n
FROM curated GROUP BY month ORDER BY month"""


USAGE_HISTOGRAM = "WITH" + STAGED_CTE + """,
vals AS (SELECT lusage AS v FROM staged WHERE lusage IS NOT NULL),
r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM vals HAVING count(*) > 0),
e AS (SELECT k, CASE WHEN k = 50 THEN hi ELSE k * ((hi - lo) / 50) + lo END AS edge
      FROM r, range(0, 51) t(k)),
b AS (SELECT (SELECT count(*) FROM e WHERE e.k BETWEEN 1 AND 49 AND e.edge <= vals.v) + 1 AS bin
      FROM vals)
SELECT CAST(e1.k + 1 AS BIGINT) AS bin, e1.edge AS lo, e2.edge AS hi,
       (SELECT count(*) FROM b WHERE b.bin = e1.k + 1) AS n
FROM e e1 JOIN e e2 ON e2.k = e1.k + 1
ORDER BY bin"""

PRE_POST_HISTOGRAM = "WITH" + CASCADE_CTE + """,
vals AS (SELECT 'pre' AS stage, lusage AS v FROM staged WHERE lusage IS NOT NULL
         UNION ALL SELECT 'post', lusage FROM curated WHERE lusage IS NOT NULL),
r AS (SELECT stage, CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM vals GROUP BY stage),
e AS (SELECT stage, k, CASE WHEN k = 50 THEN hi ELSE k * ((hi - lo) / 50) + lo END AS edge
      FROM r, range(0, 51) t(k)),
b AS (SELECT stage, (SELECT count(*) FROM e WHERE e.stage = vals.stage AND e.k BETWEEN 1 AND 49
                     AND e.edge <= vals.v) + 1 AS bin
      FROM vals)
SELECT e1.stage, CAST(e1.k + 1 AS BIGINT) AS bin, e1.edge AS lo, e2.edge AS hi,
       (SELECT count(*) FROM b WHERE b.stage = e1.stage AND b.bin = e1.k + 1) AS n
FROM e e1 JOIN e e2 ON e2.stage = e1.stage AND e2.k = e1.k + 1
ORDER BY e1.stage DESC, bin"""

_DESCRIBED = ["lusage", "lusage1", "lusage2", "lusage3", "lusage4", "lusage5", "lusage6", "size_sqft"]

DESCRIBE_USAGE = "WITH" + STAGED_CTE + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg(CAST({c} AS DOUBLE)) AS mean,
       stddev_samp(CAST({c} AS DOUBLE)) AS std, min(CAST({c} AS DOUBLE)) AS min,
       quantile_cont(CAST({c} AS DOUBLE), 0.25) AS q25, quantile_cont(CAST({c} AS DOUBLE), 0.5) AS q50,
       quantile_cont(CAST({c} AS DOUBLE), 0.75) AS q75, max(CAST({c} AS DOUBLE)) AS max
FROM staged"""
    for c in _DESCRIBED
)

ROW_POLICY_VIEW = "WITH" + CASCADE_CTE + """
SELECT * FROM curated
WHERE zipcode IN (SELECT zipcode FROM zip_grants
                  WHERE grantee = 'group:analysts@example.org' AND zipcode IS NOT NULL)"""

SCOPED_MONTHLY_USAGE = "WITH" + CASCADE_CTE + """
SELECT month, avg(lusage) AS avg_lusage, count(*) AS n FROM curated
WHERE zipcode IN (SELECT zipcode FROM zip_grants
                  WHERE grantee = 'group:field-ops@example.org' AND zipcode IS NOT NULL)
GROUP BY month ORDER BY month"""

COLUMN_POLICY_VIEW = "WITH" + CASCADE_CTE + """
SELECT * EXCLUDE (income2, income3, income4, income5, income6, income7, income8, income9) FROM curated"""

_CURATED_NAMES = _RAW_NAMES + ["period_date", "ingestion_ts", "was_imputed", "impute_strategy"]

GRANTEE_ACCESS_SUMMARY = "WITH" + CASCADE_CTE + """,
g AS (SELECT grantee FROM zip_grants UNION SELECT grantee FROM tag_grants),
z AS (SELECT DISTINCT grantee, zipcode FROM zip_grants WHERE zipcode IS NOT NULL),
tagged AS (SELECT column_name, policy_tag FROM column_tags
           WHERE policy_tag IS NOT NULL AND column_name IN (""" + ", ".join(f"'{c}'" for c in _CURATED_NAMES) + """))
SELECT g.grantee,
       (SELECT count(*) FROM z WHERE z.grantee = g.grantee) AS n_zipcodes,
       (SELECT count(*) FROM curated c
         WHERE c.zipcode IN (SELECT zipcode FROM z WHERE z.grantee = g.grantee)) AS n_visible_rows,
       (SELECT count(*) FROM tagged t
         WHERE t.policy_tag NOT IN (SELECT policy_tag FROM tag_grants tg WHERE tg.grantee = g.grantee))
         AS n_hidden_columns
FROM g"""

PUBLISHED_CURATED = "WITH" + CASCADE_CTE + "\nSELECT * FROM curated WHERE hh_id IS NOT NULL"

APPENDED_TWICE = "WITH" + CASCADE_CTE + """
SELECT * FROM curated WHERE hh_id IS NOT NULL
UNION ALL
SELECT * FROM curated WHERE hh_id IS NOT NULL"""

ROWS_PER_PERIOD = "WITH" + STAGED_CTE + """
SELECT period_date, count(*) AS n FROM staged GROUP BY period_date ORDER BY period_date"""

DUPLICATE_UPLOADS = """
WITH u AS (SELECT file_name, upload_id, min(timezone('UTC', received_at)) AS t
           FROM usage_uploads GROUP BY file_name, upload_id),
f AS (SELECT file_name, count(*) AS n_uploads, min(t) AS first_received, max(t) AS last_received
      FROM u GROUP BY file_name HAVING count(*) >= 2),
sig AS (SELECT file_name, upload_id,
               string_agg(CAST(line_no AS VARCHAR) || chr(1) || record, chr(2) ORDER BY line_no) AS s
        FROM usage_uploads WHERE file_name IN (SELECT file_name FROM f) GROUP BY file_name, upload_id)
SELECT f.file_name, f.n_uploads, f.first_received, f.last_received,
       (SELECT count(DISTINCT s) FROM sig WHERE sig.file_name = f.file_name) = 1 AS same_content
FROM f"""

_NUMERIC = ["month", "size_sqft", "lusage1", "lusage2", "lusage3", "lusage4", "lusage5", "lusage6"]
_CATEGORICAL = ["mozip", "zipcode", "children", "owner", "hhsize2", "hhsize3", "hhsize4", "hhsize5plus"] + [
    f"income{i}" for i in range(2, 10)
]

_FEATURE_CTE = STAGED_CTE + """,
lab AS (SELECT * FROM staged WHERE lusage IS NOT NULL),
num AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS f, CAST({c} AS DOUBLE) AS x FROM lab" for c in _NUMERIC
) + """),
med AS (SELECT f, quantile_cont(x, 0.5) AS m, count(x) AS n FROM num GROUP BY f),
cat AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS f, CAST({c} AS VARCHAR) AS v FROM lab" for c in _CATEGORICAL
) + """),
counts AS (SELECT f, v, count(*) AS n FROM cat WHERE v IS NOT NULL GROUP BY f, v),
ranked AS (SELECT f, v, n, row_number() OVER (PARTITION BY f ORDER BY n DESC, v) AS rn FROM counts),
names AS (SELECT * FROM (VALUES """ + ", ".join(f"('{c}')" for c in _CATEGORICAL) + """) t(f)),
modes AS (SELECT names.f, r.v AS mode, coalesce(r.n, 0) AS n
          FROM names LEFT JOIN ranked r ON r.f = names.f AND r.rn = 1),
vocab AS (SELECT cat.f, coalesce(cat.v, modes.mode) AS v, count(*) AS n
          FROM cat JOIN modes ON cat.f = modes.f
          WHERE coalesce(cat.v, modes.mode) IS NOT NULL GROUP BY 1, 2)"""

NUMERIC_FEATURE_MEDIANS = "WITH" + _FEATURE_CTE + """
SELECT f AS feature, m AS median, n AS n_observed FROM med"""

CATEGORICAL_FEATURE_MODES = "WITH" + _FEATURE_CTE + """
SELECT f AS feature, mode, n FROM modes"""

ONE_HOT_FEATURES = "WITH" + _FEATURE_CTE + """
SELECT f AS feature, v AS value, n FROM vocab"""

FEATURE_MATRIX = "WITH" + _FEATURE_CTE + "\n" + "\nUNION ALL\n".join(
    [
        f"""SELECT hh_id, year, month, '{c}' AS feature,
       coalesce(CAST({c} AS DOUBLE), (SELECT m FROM med WHERE f = '{c}')) AS value FROM staged"""
        for c in _NUMERIC
    ]
    + [
        f"""SELECT hh_id, year, month, '{c}=' || fv AS feature, 1.0 AS value
FROM (SELECT hh_id, year, month,
             coalesce(CAST({c} AS VARCHAR), (SELECT mode FROM modes WHERE f = '{c}')) AS fv FROM staged) s
WHERE fv IN (SELECT v FROM vocab WHERE f = '{c}')"""
        for c in _CATEGORICAL
    ]
)

HOUSEHOLD_COVERAGE = "WITH" + STAGED_CTE + """
SELECT hh_id, count(DISTINCT period_date) AS n_months, 10 - count(DISTINCT period_date) AS n_missing,
       min(period_date) AS first_period, max(period_date) AS last_period, count(*) AS n_rows
FROM staged WHERE hh_id IS NOT NULL GROUP BY hh_id"""

MOZIP_CONSISTENCY = "WITH" + STAGED_CTE + """,
k AS (SELECT CASE WHEN mozip IS NULL OR zipcode IS NULL OR year IS NULL OR month IS NULL THEN NULL
                  WHEN mozip = e THEN 'ok'
                  WHEN trim(mozip) = e THEN 'whitespace'
                  WHEN lower(mozip) = lower(e) THEN 'case'
                  WHEN split_part(mozip, '-', 1) = zipcode THEN 'period'
                  ELSE 'other' END AS kind
      FROM (SELECT *, zipcode || '-' || CAST(year AS VARCHAR) || '-' || lpad(CAST(month AS VARCHAR), 2, '0') AS e
            FROM staged))
SELECT kind, count(*) AS n, count(*) / (SELECT count(*) FROM staged) AS share FROM k GROUP BY kind ORDER BY kind NULLS LAST"""

USAGE_OUTLIERS = "WITH" + STAGED_CTE + """,
m1 AS (SELECT year, month, mozip, quantile_cont(lusage, 0.5) AS m
       FROM staged WHERE lusage IS NOT NULL GROUP BY year, month, mozip)
SELECT s.hh_id, s.year, s.month, s.mozip, s.lusage, m1.m AS cell_median, s.lusage - m1.m AS deviation
FROM staged s JOIN m1 ON s.year = m1.year AND s.month = m1.month AND s.mozip = m1.mozip
WHERE s.lusage IS NOT NULL AND abs(s.lusage - m1.m) > 1.5"""

# One row per household-month of the delivered readings, filled by the median cascade.
CURATED_READINGS_CTE = f"""
latest AS (
  SELECT * FROM usage_readings
  WHERE year IN (2010, 2011) AND month BETWEEN 4 AND 8
    AND zipcode IS NOT NULL AND mozip IS NOT NULL AND hh_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY hh_id, year, month
                             ORDER BY lusage IS NOT NULL DESC, received_at DESC, reading_id DESC) = 1
),
m1 AS (SELECT year, month, mozip, quantile_cont(lusage, 0.5) AS m FROM latest GROUP BY ALL),
m2 AS (SELECT zipcode, month, quantile_cont(lusage, 0.5) AS m FROM latest GROUP BY ALL),
m3 AS (SELECT quantile_cont(lusage, 0.5) AS m FROM latest),
curated_readings AS (
  SELECT l.* EXCLUDE (reading_id, delivery_id, received_at) REPLACE (coalesce(lusage, m1.m, m2.m, m3.m) AS lusage),
         make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), 1) AS period_date, {RUN_TS} AS ingestion_ts,
         lusage IS NULL AS was_imputed,
         CASE WHEN lusage IS NULL THEN 'median_by_mozip_zipcode_month' END AS impute_strategy
  FROM latest l LEFT JOIN m1 USING (year, month, mozip) LEFT JOIN m2 USING (zipcode, month) CROSS JOIN m3
)"""

CURATED_DEDUP = "WITH" + CURATED_READINGS_CTE + "\nSELECT " + ", ".join(_RAW_NAMES) + """,
       period_date, ingestion_ts, was_imputed, impute_strategy
FROM curated_readings"""

ZIP_MONTH_ENERGY = "WITH" + CURATED_READINGS_CTE + """
SELECT zipcode, year, month, count(*) AS n_households, sum(exp(lusage)) AS total_kwh,
       sum(exp(lusage)) / count(*) AS avg_kwh,
       sum(CASE WHEN was_imputed THEN exp(lusage) WHEN lusage IS NOT NULL THEN 0 END) AS imputed_kwh
FROM curated_readings
GROUP BY zipcode, year, month"""

DELIVERY_MONITOR = """
WITH kinds AS (
  SELECT *, CASE
    WHEN hh_id IS NULL OR year IS NULL OR month IS NULL THEN 'unkeyed'
    WHEN row_number() OVER history = 1 THEN 'new'
    WHEN lusage IS NOT DISTINCT FROM lag(lusage) OVER history THEN 'repeated'
    ELSE 'corrected' END AS kind
  FROM usage_readings
  WINDOW history AS (PARTITION BY hh_id, year, month ORDER BY received_at, reading_id)
)
SELECT delivery_id, max(received_at) AS received_at, count(*) AS n_rows,
       count(*) FILTER (WHERE kind = 'new') AS n_new, count(*) FILTER (WHERE kind = 'repeated') AS n_repeated,
       count(*) FILTER (WHERE kind = 'corrected') AS n_corrected, count(*) FILTER (WHERE kind = 'unkeyed') AS n_unkeyed,
       count(*) FILTER (WHERE lusage IS NULL) AS n_missing
FROM kinds GROUP BY delivery_id"""

# Every household-month's best reading is sought anew for each date.
USAGE_REVISIONS = """
WITH staged AS (
  SELECT *, CAST(date_trunc('month', received_at) + INTERVAL 1 MONTH AS DATE) AS known_from
  FROM usage_readings
  WHERE year IN (2010, 2011) AND month BETWEEN 4 AND 8
    AND hh_id IS NOT NULL AND zipcode IS NOT NULL AND mozip IS NOT NULL
), dates AS (
  SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS date_before FROM (SELECT DISTINCT known_from AS as_of FROM staged)
), best AS (
  SELECT as_of, date_before, hh_id, year, month, lusage FROM dates JOIN staged ON known_from <= as_of
  QUALIFY row_number() OVER (
    PARTITION BY as_of, hh_id, year, month ORDER BY lusage IS NULL, received_at DESC, reading_id DESC) = 1
)
SELECT b.year, b.month, b.as_of, count(*) AS n_households, count(*) FILTER (WHERE b.lusage IS NULL) AS n_missing,
       avg(b.lusage) AS avg_lusage,
       count(*) FILTER (WHERE p.hh_id IS NOT NULL AND p.lusage IS DISTINCT FROM b.lusage) AS n_revised
FROM best b LEFT JOIN best p
  ON p.as_of = b.date_before AND p.hh_id = b.hh_id AND p.year = b.year AND p.month = b.month
GROUP BY b.year, b.month, b.as_of"""

LAYER_RECONCILIATION = "WITH" + STAGED_CTE + """
SELECT r.year, r.month, count(*) AS n_raw,
       (SELECT count(*) FROM staged s WHERE s.year = r.year AND s.month = r.month) AS n_staged,
       (SELECT count(*) FROM staged s WHERE s.year = r.year AND s.month = r.month AND hh_id IS NOT NULL) AS n_curated,
       (SELECT count(*) FROM staged s WHERE s.year = r.year AND s.month = r.month AND hh_id IS NOT NULL AND lusage IS NULL)
         AS n_imputed
FROM raw_usage r GROUP BY r.year, r.month"""

MEDIAN_FILL_BACKTEST = "WITH" + STAGED_CTE + """,
others AS (
  SELECT lusage,
         quantile_cont(lusage, 0.5) OVER (PARTITION BY year, month, mozip
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS m1,
         quantile_cont(lusage, 0.5) OVER (PARTITION BY zipcode, month
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS m2,
         quantile_cont(lusage, 0.5) OVER (
           ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS m3
  FROM staged WHERE lusage IS NOT NULL
)
SELECT tier, count(*) AS n, avg(abs(e)) AS mae, sqrt(avg(e * e)) AS rmse, avg(e) AS bias
FROM (SELECT CASE WHEN m1 IS NOT NULL THEN 1 WHEN m2 IS NOT NULL THEN 2 WHEN m3 IS NOT NULL THEN 3 END AS tier,
             coalesce(m1, m2, m3) - lusage AS e FROM others)
WHERE tier IS NOT NULL GROUP BY tier ORDER BY tier"""

USAGE_CHANGE_SINCE_2009 = "WITH" + STAGED_CTE + """
SELECT zipcode, year, month, count(*) AS n_pairs, avg(change) AS avg_change, 100 * (exp(avg(change)) - 1) AS pct_change
FROM (SELECT *, lusage - CASE month WHEN 4 THEN lusage1 WHEN 5 THEN lusage2 WHEN 6 THEN lusage3
                                    WHEN 7 THEN lusage4 WHEN 8 THEN lusage5 END AS change FROM staged)
WHERE change IS NOT NULL
GROUP BY zipcode, year, month"""
