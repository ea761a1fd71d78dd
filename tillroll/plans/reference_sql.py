"""Reference SQL for the deterministic jobs, written for DuckDB over the input tables.

Each constant states in plain SQL what one job returns, over views named like the input
tables (store_transactions, sale_feed_rows, feed_files, product_catalog,
customer_master_prior). The test suite runs them in DuckDB and compares the rows with
the Spark jobs. They restate the rules independently of the DataFrame code:

* DuckDB has no ``initcap``; :data:`STD` splits on U+0020 and title-cases each word.
* RE2's ``\\S`` only knows ASCII white space, so :data:`VISIBLE` lists Unicode white
  space explicitly.
"""

from __future__ import annotations


def _std(x: str) -> str:
    """Standardized name: trim U+0020, title-case words split on U+0020."""
    return (
        f"array_to_string(list_transform(string_split(trim({x}, ' '), ' '), "
        f"lambda w: upper(left(w, 1)) || lower(substr(w, 2))), ' ')"
    )


def _key(x: str) -> str:
    """Entity key: MD5 of the upper-cased, U+0020-trimmed spelling.

    Full Unicode upper-casing maps 'ß' to 'SS'; DuckDB's upper gives 'ẞ', so it is
    replaced first.
    """
    return f"md5(upper(replace(trim({x}, ' '), 'ß', 'SS')))"


STD = _std("x")
# Unicode White_Space characters; a name passes when it holds any other character.
VISIBLE = r"[^\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
HEADER = "Transaction_ID,Customer_Name,Product_Name,Quantity,Price,Date"

ENRICHED = f"""enriched AS (
  SELECT *, price * quantity AS revenue,
         CASE WHEN customer_name IS NOT NULL THEN {_std('customer_name')} END AS std_customer,
         CASE WHEN customer_name IS NOT NULL THEN {_key('customer_name')} END AS customer_key,
         CASE WHEN product_name IS NOT NULL THEN {_std('product_name')} END AS std_product,
         CASE WHEN product_name IS NOT NULL THEN {_key('product_name')} END AS product_key
  FROM store_transactions)"""


def _master(column: str, key: str) -> str:
    return f"""SELECT {column} AS original_name, {_std(column)} AS standardized_name,
       {_key(column)} AS {key}, count(*) AS record_count
FROM store_transactions WHERE {column} IS NOT NULL GROUP BY {column}"""


MASTER_CUSTOMERS = _master("customer_name", "customer_key")
MASTER_PRODUCTS = _master("product_name", "product_key")

NAME_COUNTS = """SELECT 'customers' AS entity, customer_name AS name, count(*) AS record_count
FROM store_transactions GROUP BY customer_name
UNION ALL
SELECT 'products', product_name, count(*) FROM store_transactions GROUP BY product_name"""

DATA_QUALITY_SUMMARY = f"""WITH n AS ({NAME_COUNTS}),
e AS (SELECT * FROM (VALUES ('customers'), ('products')) t(entity))
SELECT e.entity AS entity_type,
       CAST(coalesce(sum(n.record_count), 0) AS BIGINT) AS total_records,
       CAST(count(n.record_count) AS BIGINT) AS unique_records,
       CAST(coalesce(sum(n.record_count), 0) - count(n.record_count) AS BIGINT) AS duplicate_records,
       CAST(count(n.record_count) AS BIGINT) AS standardization_applied
FROM e LEFT JOIN n ON n.entity = e.entity GROUP BY e.entity"""


def _golden(master_sql: str, key: str) -> str:
    return f"""WITH m AS ({master_sql})
SELECT {key}, arg_min(original_name, (-record_count, original_name)) AS original_name,
       arg_min(standardized_name, (-record_count, original_name)) AS standardized_name,
       CAST(sum(record_count) AS BIGINT) AS record_count, count(*) AS spelling_count
FROM m GROUP BY {key}"""


GOLDEN_CUSTOMERS = _golden(MASTER_CUSTOMERS, "customer_key")
GOLDEN_PRODUCTS = _golden(MASTER_PRODUCTS, "product_key")

SPELLING_VARIANTS = f"""WITH m AS ({MASTER_CUSTOMERS})
SELECT customer_key, list_sort(list(original_name)) AS spellings, count(*) AS spelling_count,
       CAST(sum(record_count) AS BIGINT) AS record_count
FROM m GROUP BY customer_key HAVING count(*) >= 2"""

MASTER_KEY_AUDIT = f"""WITH p AS (
  SELECT *, min(customer_id) OVER (PARTITION BY original_name) AS first_id FROM customer_master_prior)
SELECT customer_id, 'key_mismatch' AS issue, original_name FROM p
  WHERE customer_key <> {_key('original_name')}
UNION ALL SELECT customer_id, 'name_mismatch', original_name FROM p
  WHERE standardized_name IS NOT NULL AND standardized_name <> {_std('original_name')}
UNION ALL SELECT customer_id, 'missing_name', original_name FROM p WHERE standardized_name IS NULL
UNION ALL SELECT customer_id, 'repeated_spelling', original_name FROM p WHERE customer_id > first_id"""

ENRICH_TRANSACTIONS = f"""WITH {ENRICHED}
SELECT id, std_customer AS standardized_customer_name, customer_key,
       std_product AS standardized_product_name, product_key FROM enriched"""

REVENUE_PER_PRODUCT = f"""WITH {ENRICHED}
SELECT std_product AS product_name, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM enriched GROUP BY std_product"""

CUSTOMER_REVENUE = f"""WITH {ENRICHED}
SELECT std_customer AS customer_name, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue
FROM enriched GROUP BY std_customer"""

MONTHLY_REVENUE = """SELECT CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS monthly_revenue
FROM store_transactions GROUP BY 1"""

MONTHLY_REVENUE_BY_YEAR = """SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS monthly_revenue
FROM store_transactions GROUP BY 1, 2"""

TOP_PRODUCTS = f"""WITH r AS ({REVENUE_PER_PRODUCT}),
t AS (SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_name ASC NULLS LAST) AS rk FROM r)
SELECT CAST(rk AS INTEGER) AS rank, product_name, total_revenue,
       CASE WHEN rk <= 3 THEN 'rank-' || rk ELSE 'rank-other' END AS tier
FROM t WHERE rk <= 5"""

MONTHLY_SERIES = f"""WITH m AS ({MONTHLY_REVENUE})
SELECT CAST(row_number() OVER (ORDER BY month ASC NULLS FIRST) AS INTEGER) AS position, month,
       ['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec'][month] AS label,
       monthly_revenue, '$' || CAST(round_even(monthly_revenue, 2) AS VARCHAR) AS amount_text
FROM m"""

KPI_SUMMARY = f"""WITH t AS ({TOP_PRODUCTS}), m AS ({MONTHLY_REVENUE}),
k AS (SELECT (SELECT CAST(count(*) AS INTEGER) FROM t) AS top_product_count,
             (SELECT CAST(coalesce(max(total_revenue) FILTER (WHERE rank = 1), 0) AS DECIMAL(31,2)) FROM t) AS best_product_revenue,
             (SELECT CAST(count(*) AS INTEGER) FROM m) AS months_tracked,
             (SELECT CAST(coalesce(sum(monthly_revenue), 0) AS DECIMAL(31,2)) FROM m) AS total_revenue)
SELECT *, '$' || CAST(CAST(round_even(best_product_revenue, 0) AS DECIMAL(31,0)) AS VARCHAR) AS best_text,
       '$' || CAST(CAST(round_even(total_revenue, 0) AS DECIMAL(31,0)) AS VARCHAR) AS total_text FROM k"""

ROW_COUNTS = f"""WITH {ENRICHED}
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM store_transactions
UNION ALL SELECT 'master_customers', count(DISTINCT customer_name) FROM store_transactions
UNION ALL SELECT 'master_products', count(DISTINCT product_name) FROM store_transactions
UNION ALL SELECT 'data_quality_summary', 2
UNION ALL SELECT 'revenue_per_product', (SELECT count(*) FROM (SELECT DISTINCT std_product FROM enriched))
UNION ALL SELECT 'monthly_revenue', (SELECT count(*) FROM (SELECT DISTINCT month(sale_date) FROM store_transactions))
UNION ALL SELECT 'customer_revenue', (SELECT count(*) FROM (SELECT DISTINCT std_customer FROM enriched))"""

REVENUE_RECONCILIATION = f"""WITH {ENRICHED},
s AS (SELECT CAST(coalesce(sum(revenue), 0) AS DECIMAL(31,2)) AS fact_total,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(31,2)) AS product_total,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(31,2)) AS month_total,
             CAST(coalesce(sum(revenue), 0) AS DECIMAL(31,2)) AS customer_total FROM enriched)
SELECT *, true AS balanced FROM s"""

CATALOG_MATCH = f"""matched AS (
  SELECT t.*, t.price * t.quantity AS revenue, c.product_code, c.product_name AS catalog_name, c.category, c.list_price
  FROM store_transactions t LEFT JOIN product_catalog c
    ON {_key('t.product_name')} = {_key('c.product_name')})"""

REVENUE_BY_CATEGORY = f"""WITH {CATALOG_MATCH}
SELECT category, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(*) AS sales
FROM matched GROUP BY category"""

REVENUE_ROLLUP = f"""WITH {CATALOG_MATCH}
SELECT CASE grouping(category, catalog_name) WHEN 0 THEN 'product' WHEN 1 THEN 'category' ELSE 'all' END AS level,
       category, catalog_name AS product_name, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue, count(*) AS sales
FROM matched GROUP BY ROLLUP (category, catalog_name)"""

PRODUCT_MONTH_REVENUE = f"""WITH {ENRICHED}
SELECT std_product AS product_name,
""" + ",\n".join(
    f"       CAST(sum(revenue) FILTER (WHERE month(sale_date) = {m}) AS DECIMAL(31,2)) AS m{m:02d}"
    for m in range(1, 13)
) + """,
       CAST(sum(revenue) AS DECIMAL(31,2)) AS total
FROM enriched GROUP BY std_product"""

DAILY_REVENUE = """SELECT sale_date, count(*) AS sales, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue
FROM store_transactions GROUP BY sale_date"""

TRAILING_30_DAY_REVENUE = """WITH d AS (
  SELECT sale_date AS day, sum(price * quantity) AS rev, count(*) AS n
  FROM store_transactions WHERE sale_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT cal.day,
       CAST(coalesce((SELECT rev FROM d WHERE d.day = cal.day), 0) AS DECIMAL(31,2)) AS day_revenue,
       CAST(coalesce((SELECT sum(rev) FROM d WHERE d.day BETWEEN cal.day - 29 AND cal.day), 0) AS DECIMAL(31,2)) AS trailing_revenue,
       CAST(coalesce((SELECT sum(n) FROM d WHERE d.day BETWEEN cal.day - 29 AND cal.day), 0) AS BIGINT) AS trailing_sales
FROM cal"""

MONTH_OVER_MONTH_GROWTH = f"""WITH m AS ({MONTHLY_REVENUE_BY_YEAR}), d AS (
  SELECT year, month, monthly_revenue AS revenue, year * 12 + month - 1 AS idx FROM m WHERE year IS NOT NULL)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN CAST(a.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 END AS growth
FROM d a LEFT JOIN d b ON b.idx = a.idx - 1"""

TOP_CUSTOMERS_PER_PRODUCT = f"""WITH {ENRICHED}, s AS (
  SELECT std_product AS product_name, std_customer AS customer_name, CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue
  FROM enriched WHERE std_product IS NOT NULL AND std_customer IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_name ORDER BY revenue DESC NULLS LAST, customer_name) AS rk FROM s)
SELECT product_name, CAST(rk AS INTEGER) AS rank, customer_name, revenue FROM r WHERE rk <= 3"""

CUSTOMER_PURCHASE_SUMMARY = f"""WITH {ENRICHED}
SELECT customer_key, min(sale_date) AS first_sale, max(sale_date) AS last_sale, count(*) AS sales,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(revenue) AS DECIMAL(31,2)) AS revenue,
       count(DISTINCT std_product) AS products, CAST(sum(revenue) AS DOUBLE) / count(revenue) AS avg_sale
FROM enriched WHERE customer_key IS NOT NULL GROUP BY customer_key"""

REVENUE_BY_SOURCE_FILE = """SELECT source_file, count(*) AS sales, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue,
       min(sale_date) AS first_sale_date, max(sale_date) AS last_sale_date,
       min(created_at) AS loaded_from, max(created_at) AS loaded_to
FROM store_transactions GROUP BY source_file"""

COHORT_RETENTION = f"""WITH {ENRICHED}, a AS (
  SELECT DISTINCT customer_key, year(sale_date) * 12 + month(sale_date) - 1 AS m
  FROM enriched WHERE customer_key IS NOT NULL AND sale_date IS NOT NULL),
f AS (SELECT customer_key, min(m) AS c FROM a GROUP BY 1),
z AS (SELECT c, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT printf('%04d-%02d', CAST(floor(f.c / 12) AS INTEGER), CAST(f.c % 12 + 1 AS INTEGER)) AS cohort,
       CAST(a.m - f.c AS INTEGER) AS months_since, count(*) AS customers, any_value(z.cohort_size) AS cohort_size
FROM a JOIN f USING (customer_key) JOIN z ON z.c = f.c GROUP BY f.c, a.m - f.c"""

PRICE_VS_LIST = f"""WITH {CATALOG_MATCH}
SELECT product_code, list_price, count(*) AS sales, avg(CAST(price AS DOUBLE)) AS avg_price,
       avg(CASE WHEN abs(price - list_price) > list_price * 0.2 THEN 1.0 ELSE 0.0 END) AS off_list_share
FROM matched WHERE price IS NOT NULL AND product_code IS NOT NULL GROUP BY product_code, list_price"""

VALIDATED = f"""validated AS (
  SELECT t.*, CASE
    WHEN NOT coalesce(t.transaction_id > 0, false) THEN 'transaction_id'
    WHEN NOT coalesce(regexp_matches(t.customer_name, '{VISIBLE}'), false) THEN 'customer_name'
    WHEN t.product_name IS NULL OR t.product_name NOT IN (SELECT product_name FROM product_catalog) THEN 'product_name'
    WHEN NOT coalesce(t.quantity BETWEEN 1 AND 5, false) THEN 'quantity'
    WHEN NOT coalesce(t.price BETWEEN 50.00 AND 1500.00, false) THEN 'price'
    WHEN t.sale_date IS NULL THEN 'sale_date' END AS failed_rule
  FROM store_transactions t)"""

VALIDATE_TRANSACTIONS = f"WITH {VALIDATED} SELECT id, failed_rule FROM validated"

VALID_TRANSACTIONS = f"""WITH {VALIDATED}
SELECT id, transaction_id, source_file, customer_name, product_name, quantity, price, sale_date,
       row_number() OVER (ORDER BY source_file, transaction_id, id) AS seq
FROM validated WHERE failed_rule IS NULL"""

VALIDATION_FAILURE_SUMMARY = f"""WITH {VALIDATED}
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, failed_rule,
       count(*) AS row_count FROM validated GROUP BY 1, 2, 3"""

REQUIRE_TRANSACTIONS = "SELECT count(*) AS transaction_count FROM store_transactions"

CHECK_MASTERS = """SELECT count(DISTINCT customer_name) AS customers, count(DISTINCT product_name) AS products,
       CAST(2 AS BIGINT) AS quality_records FROM store_transactions"""

DOMAIN_VIOLATIONS = """SELECT id, 'customer_name' AS column_name, CAST(length(customer_name) AS INTEGER) AS length
FROM store_transactions WHERE length(customer_name) > 255
UNION ALL SELECT id, 'product_name', length(product_name) FROM store_transactions WHERE length(product_name) > 255
UNION ALL SELECT id, 'source_file', length(source_file) FROM store_transactions WHERE length(source_file) > 100"""

NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?"
JUDGED_LINES = rf"""typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(transaction_id, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(transaction_id, ' ') AS BIGINT) END AS t_tid,
    CASE WHEN customer_name <> '' THEN customer_name END AS t_cust,
    CASE WHEN product_name <> '' THEN product_name END AS t_prod,
    CASE WHEN regexp_full_match(trim(quantity, ' '), '{NUMBER}')
         THEN TRY_CAST(regexp_extract(trim(quantity, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS t_qty,
    CASE WHEN regexp_full_match(trim(price, ' '), '{NUMBER}') THEN TRY_CAST(trim(price, ' ') AS DECIMAL(10,2)) END AS t_price,
    CASE WHEN regexp_full_match(trim(sale_date, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN CAST(TRY_STRPTIME(trim(sale_date, ' '), '%Y-%m-%d') AS DATE) END AS t_date
  FROM lines),
judged AS (
  SELECT *, CASE WHEN field_count <> 6 THEN 'malformed' WHEN t_tid IS NULL THEN 'transaction_id'
    WHEN t_qty IS NULL THEN 'quantity'
    WHEN price IS NOT NULL AND trim(price, ' ') <> '' AND t_price IS NULL THEN 'price'
    WHEN sale_date IS NOT NULL AND trim(sale_date, ' ') <> '' AND t_date IS NULL THEN 'sale_date' END AS reject_reason
  FROM typed)"""
TYPED_LINES = f"""lines AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS rn FROM sale_feed_rows) WHERE rn = 1),
{JUDGED_LINES}"""

COERCE_FEED_ROWS = f"""WITH {TYPED_LINES}
SELECT source_file, line_no, t_tid AS transaction_id, t_cust AS customer_name, t_prod AS product_name,
       t_qty AS quantity, t_price AS price, t_date AS sale_date, reject_reason FROM judged"""

DUPLICATE_TRANSACTION_KEYS = f"""WITH {TYPED_LINES}
SELECT t_tid AS transaction_id, source_file, count(*) AS line_count, min(line_no) AS first_line, max(line_no) AS last_line
FROM judged WHERE reject_reason IS NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

ASSESSED = f"""{TYPED_LINES},
idc AS (SELECT source_file, t_tid, count(*) AS n FROM judged WHERE reject_reason IS NULL GROUP BY 1, 2),
flagged AS (
  SELECT j.*, coalesce(j.reject_reason IS NULL AND (length(j.t_cust) > 255 OR length(j.t_prod) > 255), false) AS too_long,
         coalesce(j.reject_reason IS NULL AND idc.n > 1, false) AS dup
  FROM judged j LEFT JOIN idc ON j.source_file = idc.source_file AND j.t_tid = idc.t_tid),
perfile AS (SELECT source_file, bool_or(dup) AS fdup, bool_or(too_long) AS flong FROM flagged GROUP BY 1),
assessed AS (
  SELECT f.*, ff.landed_at, ff.producer,
    CASE WHEN ff.file_name IS NULL THEN 'unknown_file' WHEN ff.header_line <> '{HEADER}' THEN 'bad_header'
         WHEN f.reject_reason IS NOT NULL THEN f.reject_reason WHEN f.too_long THEN 'too_long'
         WHEN f.dup THEN 'duplicate_id' WHEN p.fdup OR p.flong THEN 'file_failed' END AS reason,
    CASE WHEN ff.header_line <> '{HEADER}' THEN 'bad_header' WHEN p.fdup THEN 'duplicate_id'
         WHEN p.flong THEN 'too_long' END AS file_failure
  FROM flagged f JOIN perfile p USING (source_file) LEFT JOIN feed_files ff ON f.source_file = ff.file_name)"""

LOAD_SALES_FEED = f"""WITH {ASSESSED}
SELECT t_tid AS transaction_id, source_file, t_cust AS customer_name, t_prod AS product_name,
       t_qty AS quantity, t_price AS price, t_date AS sale_date FROM assessed WHERE reason IS NULL"""

QUARANTINE_FEED_REJECTS = f"""WITH {ASSESSED}
SELECT source_file, line_no, reason, transaction_id, customer_name, product_name, quantity, price, sale_date, field_count
FROM assessed WHERE reason IS NOT NULL"""

RECOVER_QUARANTINED_LINES = rf"""WITH {ASSESSED},
candidates AS (
  WITH lines AS (
    SELECT source_file, line_no, reason, transaction_id, customer_name, product_name, quantity, field_count,
      CASE WHEN regexp_full_match(trim(price, ' '), '[+-]?[0-9]{{1,3}}(,[0-9]{{3}})+(\.[0-9]+)?') THEN replace(price, ',', '') ELSE price END AS price,
      regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(sale_date, ' '), 'T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$', ''),
        '^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})$', '\3-\2-\1'), '-([0-9])(-|$)', '-0\1\2'), '-([0-9])$', '-0\1') AS sale_date
    FROM assessed a JOIN feed_files f ON f.file_name = a.source_file
    WHERE lower(replace(f.header_line, ';', ',')) = lower('{HEADER}')),
  {JUDGED_LINES}
  SELECT *, count(*) OVER (PARTITION BY source_file, t_tid) AS same_id FROM judged
  WHERE reject_reason IS NULL AND coalesce(length(t_cust), 0) <= 255 AND coalesce(length(t_prod), 0) <= 255)
SELECT source_file, line_no, reason, t_tid AS transaction_id, t_cust AS customer_name, t_prod AS product_name,
       t_qty AS quantity, t_price AS price, t_date AS sale_date FROM candidates WHERE reason IS NOT NULL AND same_id = 1"""

FEED_FILE_LOAD_REPORT = f"""WITH {ASSESSED},
c AS (SELECT source_file, count(*) AS lines_read, count(*) FILTER (WHERE reason IS NULL) AS lines_loaded,
             any_value(file_failure) AS failure FROM assessed GROUP BY 1),
r AS (SELECT source_file, count(*) AS n FROM sale_feed_rows GROUP BY 1)
SELECT f.file_name, f.landed_at,
  CASE WHEN coalesce(c.lines_read, 0) = 0 THEN 'empty'
       WHEN f.header_line <> '{HEADER}' OR c.failure IS NOT NULL THEN 'failed' ELSE 'loaded' END AS status,
  CASE WHEN coalesce(c.lines_read, 0) = 0 THEN NULL WHEN f.header_line <> '{HEADER}' THEN 'bad_header' ELSE c.failure END AS failure,
  coalesce(c.lines_read, 0) AS lines_read, coalesce(r.n, 0) - coalesce(c.lines_read, 0) AS lines_replayed,
  coalesce(c.lines_loaded, 0) AS lines_loaded, coalesce(c.lines_read, 0) - coalesce(c.lines_loaded, 0) AS lines_rejected
FROM feed_files f LEFT JOIN c ON c.source_file = f.file_name LEFT JOIN r ON r.source_file = f.file_name"""

LATE_ARRIVAL_REPORT = f"""WITH {ASSESSED}, l AS (
  SELECT *, CAST(timezone('UTC', landed_at) AS DATE) - t_date AS delay FROM assessed WHERE reason IS NULL)
SELECT CASE WHEN t_date IS NULL THEN 'no_date' WHEN delay < 0 THEN 'future' WHEN delay <= 3 THEN '0-3'
            WHEN delay <= 30 THEN '4-30' WHEN delay <= 365 THEN '31-365' ELSE 'over_365' END AS bucket,
       count(*) AS lines, CAST(sum(t_price * t_qty) AS DECIMAL(31,2)) AS revenue, CAST(max(delay) AS INTEGER) AS max_delay
FROM l GROUP BY 1"""

REJECTED_LINES_BY_REASON = f"""WITH {ASSESSED}
SELECT producer, reason, count(*) AS line_count, count(DISTINCT source_file) AS file_count
FROM assessed WHERE reason IS NOT NULL GROUP BY 1, 2"""

FEED_FRESHNESS = f"""WITH {ASSESSED},
g AS (SELECT producer, landed_at, landed_at - lag(landed_at) OVER (PARTITION BY producer ORDER BY landed_at, file_name) AS gap FROM feed_files),
p AS (SELECT producer, count(*) AS files, min(landed_at) AS first_landed, max(landed_at) AS last_landed,
             max(epoch_us(gap)) / 3600000000.0 AS max_gap_hours FROM g GROUP BY 1),
s AS (SELECT producer, max(t_date) AS last_sale_date FROM assessed WHERE reason IS NULL GROUP BY 1)
SELECT p.*, s.last_sale_date FROM p LEFT JOIN s USING (producer)"""

BUILD_MASTER_DATA = f"""SELECT 'customers' AS entity, original_name, standardized_name, customer_key AS entity_key, record_count
FROM ({MASTER_CUSTOMERS})
UNION ALL SELECT 'products', original_name, standardized_name, product_key, record_count FROM ({MASTER_PRODUCTS})"""


def _reports(fact: str) -> str:
    return f"""WITH e AS (
  SELECT price * quantity AS revenue, month(sale_date) AS m,
         CASE WHEN customer_name IS NOT NULL THEN {_std('customer_name')} END AS c,
         CASE WHEN product_name IS NOT NULL THEN {_std('product_name')} END AS p
  FROM {fact})
SELECT 'product' AS report, p AS label, CAST(NULL AS INTEGER) AS month, CAST(sum(revenue) AS DECIMAL(31,2)) AS total_revenue FROM e GROUP BY p
UNION ALL SELECT 'customer', c, NULL, CAST(sum(revenue) AS DECIMAL(31,2)) FROM e GROUP BY c
UNION ALL SELECT 'month', NULL, CAST(m AS INTEGER), CAST(sum(revenue) AS DECIMAL(31,2)) FROM e GROUP BY m"""


BUILD_REVENUE_REPORTS = _reports("store_transactions")
RUN_DAILY_SALES_JOB = f"""WITH loaded AS (
  SELECT t_tid AS transaction_id, t_cust AS customer_name, t_prod AS product_name, t_qty AS quantity,
         t_price AS price, t_date AS sale_date
  FROM (WITH {ASSESSED} SELECT * FROM assessed WHERE reason IS NULL))
SELECT * FROM ({_reports('loaded')})"""

CSV_ROUND_TRIP = """SELECT transaction_id, CASE WHEN customer_name <> '' THEN customer_name END AS customer_name,
       CASE WHEN product_name <> '' THEN product_name END AS product_name, quantity, price, sale_date
FROM store_transactions"""

EXPORT_FACT_BY_MONTH = """SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       count(*) AS row_count, CAST(sum(price * quantity) AS DECIMAL(31,2)) AS revenue
FROM store_transactions GROUP BY 1, 2"""

HEAVY_HITTER_CUSTOMERS = """WITH c AS (SELECT customer_name AS original_name, count(*) AS n FROM store_transactions
  WHERE customer_name IS NOT NULL GROUP BY 1)
SELECT original_name, CAST(n AS DOUBLE) AS approx_count FROM c
WHERE n >= 0.01 * (SELECT count(*) FROM store_transactions WHERE customer_name IS NOT NULL)"""

MONTHLY_REVENUE_FORECAST = f"""WITH m AS ({MONTHLY_REVENUE_BY_YEAR}), d AS (
  SELECT year * 12 + month - 1 AS idx, coalesce(CAST(monthly_revenue AS DOUBLE), 0) AS y FROM m WHERE year IS NOT NULL),
s AS (SELECT unnest(range(min(idx), max(idx) + 1)) AS idx, min(idx) AS lo FROM d),
series AS (SELECT CAST(s.idx - s.lo AS DOUBLE) AS x, coalesce(d.y, 0) AS y, s.lo FROM s LEFT JOIN d USING (idx)),
fit AS (SELECT any_value(lo) AS lo, count(*) AS m, coalesce(regr_slope(y, x), 0) AS b, avg(y) AS ybar, avg(x) AS xbar FROM series),
ahead AS (SELECT lo, ybar - b * xbar AS a, b, unnest(range(m, m + 3)) AS x FROM fit)
SELECT CAST(floor((lo + x) / 12) AS INTEGER) AS year, CAST((lo + x) % 12 + 1 AS INTEGER) AS month, a + b * x AS forecast FROM ahead"""

PRODUCT_AFFINITY = f"""WITH {ENRICHED}, b AS (
  SELECT DISTINCT customer_key, sale_date, std_product FROM enriched
  WHERE customer_key IS NOT NULL AND sale_date IS NOT NULL AND std_product IS NOT NULL),
single AS (SELECT std_product, count(*) AS n FROM b GROUP BY 1),
pairs AS (SELECT x.std_product AS product_a, y.std_product AS product_b, count(*) AS support
  FROM b x JOIN b y ON x.customer_key = y.customer_key AND x.sale_date = y.sale_date AND x.std_product <> y.std_product
  GROUP BY 1, 2)
SELECT product_a, product_b, support, CAST(support AS DOUBLE) / n AS confidence
FROM pairs JOIN single ON single.std_product = pairs.product_a WHERE support >= 20"""

INCREMENTAL_FEED_LOAD = f"""WITH {ASSESSED}, loaded AS (
  SELECT t_tid AS transaction_id, source_file, t_cust AS customer_name, t_prod AS product_name,
         t_qty AS quantity, t_price AS price, t_date AS sale_date FROM assessed WHERE reason IS NULL)
SELECT transaction_id, source_file, customer_name, product_name, quantity, price, sale_date FROM store_transactions
WHERE source_file NOT IN (SELECT source_file FROM loaded)
UNION ALL SELECT * FROM loaded"""

STORE_MONTHLY_SALES = f"""WITH {ASSESSED}
SELECT producer, CAST(year(t_date) AS INTEGER) AS year, CAST(month(t_date) AS INTEGER) AS month, count(*) AS lines,
       CAST(sum(t_qty) AS BIGINT) AS units, CAST(sum(t_price * t_qty) AS DECIMAL(31,2)) AS revenue
FROM assessed WHERE reason IS NULL GROUP BY 1, 2, 3"""

MERGE_CUSTOMER_MASTER = f"""WITH run AS (SELECT max(created_at) AS r FROM store_transactions),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY original_name ORDER BY customer_id) AS rn
                     FROM customer_master_prior) WHERE rn = 1),
f AS ({MASTER_CUSTOMERS}),
j AS (SELECT coalesce(f.original_name, p.original_name) AS original_name, f.record_count AS f_count,
             f.standardized_name AS f_std, f.customer_key AS f_key, p.customer_id, p.customer_key AS p_key,
             p.standardized_name AS p_std, p.created_at, p.updated_at, p.record_count AS p_count
      FROM f FULL OUTER JOIN p ON f.original_name = p.original_name),
n AS (SELECT original_name, (SELECT max(customer_id) FROM customer_master_prior)
             + row_number() OVER (ORDER BY original_name) AS new_id FROM j WHERE customer_id IS NULL)
SELECT coalesce(j.customer_id, n.new_id) AS customer_id,
       CASE WHEN f_count IS NOT NULL THEN f_key ELSE p_key END AS customer_key,
       j.original_name,
       CASE WHEN f_count IS NOT NULL THEN f_std ELSE p_std END AS standardized_name,
       CASE WHEN j.customer_id IS NOT NULL THEN j.created_at ELSE (SELECT r FROM run) END AS created_at,
       CASE WHEN f_count IS NOT NULL AND (j.customer_id IS NULL OR f_std IS DISTINCT FROM p_std
                 OR f_key IS DISTINCT FROM p_key OR f_count IS DISTINCT FROM p_count)
            THEN (SELECT r FROM run) ELSE j.updated_at END AS updated_at,
       CAST(coalesce(f_count, p_count) AS BIGINT) AS record_count
FROM j LEFT JOIN n ON n.original_name = j.original_name"""

UPSERT_FACT_BY_KEY = f"""WITH {ASSESSED}, nw AS (
  SELECT t_tid AS transaction_id, source_file, t_cust AS customer_name, t_prod AS product_name,
         t_qty AS quantity, t_price AS price, t_date AS sale_date FROM assessed WHERE reason IS NULL),
j AS (SELECT coalesce(o.transaction_id, nw.transaction_id) AS transaction_id,
             coalesce(o.source_file, nw.source_file) AS source_file, o.id,
             nw.transaction_id IS NOT NULL AS in_new,
             o.customer_name AS o_c, o.product_name AS o_p, o.quantity AS o_q, o.price AS o_pr, o.sale_date AS o_d,
             nw.customer_name AS n_c, nw.product_name AS n_p, nw.quantity AS n_q, nw.price AS n_pr, nw.sale_date AS n_d
      FROM store_transactions o FULL OUTER JOIN nw
        ON o.transaction_id = nw.transaction_id AND o.source_file = nw.source_file),
a AS (SELECT *, CASE WHEN id IS NULL THEN 'insert' WHEN NOT in_new THEN 'keep'
                     WHEN o_c IS DISTINCT FROM n_c OR o_p IS DISTINCT FROM n_p OR o_q IS DISTINCT FROM n_q
                          OR o_pr IS DISTINCT FROM n_pr OR o_d IS DISTINCT FROM n_d THEN 'update' ELSE 'same' END AS merge_action
      FROM j)
SELECT coalesce(id, (SELECT max(id) FROM store_transactions)
                + row_number() OVER (PARTITION BY id IS NULL ORDER BY transaction_id, source_file)) AS id,
       transaction_id, source_file,
       CASE WHEN in_new THEN n_c ELSE o_c END AS customer_name, CASE WHEN in_new THEN n_p ELSE o_p END AS product_name,
       CASE WHEN in_new THEN n_q ELSE o_q END AS quantity, CASE WHEN in_new THEN n_pr ELSE o_pr END AS price,
       CASE WHEN in_new THEN n_d ELSE o_d END AS sale_date, merge_action
FROM a"""

CUSTOMER_MASTER_HISTORY = f"""WITH n AS (
  SELECT {_key('customer_name')} AS customer_key, customer_name AS original_name, CAST(created_at AS DATE) AS day
  FROM store_transactions WHERE customer_name IS NOT NULL),
d AS (SELECT DISTINCT customer_key, day FROM n),
c AS (SELECT d.customer_key, d.day, n.original_name, count(*) AS sales
      FROM d JOIN n ON n.customer_key = d.customer_key AND n.day <= d.day GROUP BY ALL),
w AS (SELECT customer_key, day, arg_min(original_name, (-sales, original_name)) AS original_name FROM c GROUP BY ALL),
p AS (SELECT *, lag(original_name) OVER (PARTITION BY customer_key ORDER BY day) AS before FROM w)
SELECT customer_key, original_name, {_std('original_name')} AS standardized_name, day AS valid_from,
       lead(day) OVER (PARTITION BY customer_key ORDER BY day) AS valid_to
FROM p WHERE before IS DISTINCT FROM original_name"""

# Equal rows are numbered on both sides: the first stored one meets the first delivered one, and so on.
_EQUAL = "source_file, transaction_id, c, p, quantity, price, sale_date"
FEED_FILE_CHECKSUM_AUDIT = f"""WITH lines AS (SELECT * FROM sale_feed_rows UNION BY NAME SELECT * FROM resent_feed_rows),
{JUDGED_LINES},
o AS (SELECT source_file, transaction_id, coalesce(customer_name, '') AS c, coalesce(product_name, '') AS p, quantity, price, sale_date
      FROM store_transactions),
n AS (SELECT source_file, t_tid AS transaction_id, coalesce(t_cust, '') AS c, coalesce(t_prod, '') AS p, t_qty AS quantity,
             t_price AS price, t_date AS sale_date
      FROM judged WHERE reject_reason IS NULL),
both_sides AS (SELECT source_file, count(*) AS pairs FROM (
  SELECT *, row_number() OVER (PARTITION BY {_EQUAL}) AS k FROM o INTERSECT SELECT *, row_number() OVER (PARTITION BY {_EQUAL}) AS k FROM n)
  GROUP BY 1),
again AS (SELECT file_name AS source_file FROM feed_files UNION SELECT source_file FROM lines),
f AS (SELECT a.source_file, stored_rows, coalesce(delivered, 0) AS delivered_rows, coalesce(pairs, 0) AS unchanged_rows
      FROM again a JOIN (SELECT source_file, count(*) AS stored_rows FROM o GROUP BY 1) USING (source_file)
      LEFT JOIN (SELECT source_file, count(*) AS delivered FROM n GROUP BY 1) USING (source_file) LEFT JOIN both_sides USING (source_file))
SELECT *, unchanged_rows < greatest(stored_rows, delivered_rows) AS content_changed FROM f"""
