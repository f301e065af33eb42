"""Reference SQL (DuckDB dialect) stating what many named queries return.

Each constant is a complete query over the stored tables registered as views
under their own names.  They are written independently of the Spark plans,
as a declarative statement of the result, and the tests compare the two.
Queries whose result depends on applying the feeds day after day (the tenure
history replay and what is built on it) have no entry here; their tests
compare the one-plan replay with a literal day-by-day loop instead.
"""

from __future__ import annotations

from decimal import Decimal

# --- shared fragments (CTE bodies) -------------------------------------------

_UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"
_SEC_DAY = "(DATE '1970-01-01' + CAST(floor({s} / 86400) AS INTEGER))"


def _cut_cents(salary: str, k: str) -> str:
    """salary * 0.9^k rounded half away from zero, exact while it fits."""
    whens = " ".join(
        f"WHEN {k} = {n} THEN ROUND(CAST({salary} AS DECIMAL(20,0)) * CAST({Decimal('0.9') ** n} AS DECIMAL({n + 1},{n})), 2)"
        for n in range(1, 25))
    return (f"CAST(CASE WHEN {salary} IS NULL THEN NULL WHEN {k} <= 0 THEN CAST({salary} AS DECIMAL(18,2)) "
            f"{whens} ELSE ROUND(CAST({salary} AS DOUBLE) * pow(0.9, {k}), 2) END AS DECIMAL(18,2))")


TENURE_NORMALIZED = f"""
tn_dated AS (
  SELECT emp_id, designation,
         {_SEC_DAY.format(s='start_date')} AS start_date,
         {_SEC_DAY.format(s='end_date')} AS end_date,
         salary,
         CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status,
         file_time
  FROM tenure_feed),
tn_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {{batch}} emp_id, end_date IS NULL
            ORDER BY salary DESC NULLS LAST, start_date DESC NULLS LAST, designation ASC NULLS LAST) AS rn
  FROM tn_dated {{where}})"""


def _normalized(name: str, where: str = "", batch: str = "") -> str:
    body = TENURE_NORMALIZED.replace("tn_dated", f"{name}_dated").replace("tn_ranked", f"{name}_ranked")
    body = body.replace("{batch}", batch).replace("{where}", where)
    return body + f""",
{name} AS (
  SELECT emp_id, designation, start_date, end_date, salary, status
  FROM {name}_ranked WHERE end_date IS NOT NULL OR rn = 1)"""


def _merged(name: str, history: str, batch: str) -> str:
    return f"""
{name}_close AS (
  SELECT emp_id, min(start_date) AS close_at FROM {batch} WHERE emp_id IS NOT NULL GROUP BY emp_id),
{name}_union AS (
  SELECT h.emp_id, h.designation, h.start_date,
         CASE WHEN c.emp_id IS NOT NULL AND h.end_date IS NULL THEN c.close_at ELSE h.end_date END AS end_date,
         h.salary,
         CASE WHEN c.emp_id IS NOT NULL AND h.end_date IS NULL THEN 'INACTIVE' ELSE h.status END AS status
  FROM {history} h LEFT JOIN {name}_close c ON h.emp_id = c.emp_id
  UNION ALL
  SELECT emp_id, designation, start_date, end_date, salary, status FROM {batch}),
{name}_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id, start_date, end_date
            ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST, status ASC NULLS LAST) AS rn
  FROM {name}_union),
{name} AS (
  SELECT emp_id, designation, start_date, end_date, salary, status FROM {name}_ranked WHERE rn = 1)"""


LEAVES_LOADED = f"""
lv_valid AS (
  SELECT emp_id, TRY_CAST(date AS DATE) AS date, status, file_time, file_name, line_no
  FROM leave_feed
  WHERE emp_id IS NOT NULL AND status IS NOT NULL
    AND regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date AS DATE) IS NOT NULL),
lv_last AS (
  SELECT emp_id, date, status FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, date
              ORDER BY file_time DESC, file_name DESC, line_no DESC) AS rn FROM lv_valid) WHERE rn = 1),
lv_loaded AS (
  SELECT r.emp_id, r.date, CASE WHEN w.emp_id IS NOT NULL THEN w.status ELSE r.status END AS status
  FROM leave_register r LEFT JOIN lv_last w ON r.emp_id = w.emp_id AND r.date = w.date
  UNION ALL
  SELECT w.emp_id, w.date, w.status FROM lv_last w
  WHERE NOT EXISTS (SELECT 1 FROM leave_register r WHERE r.emp_id = w.emp_id AND r.date = w.date))"""

_SEPARATORS = (r"[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+")
_ID = "CASE WHEN regexp_full_match({v}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({v}, ' ') AS BIGINT) END"

MESSAGES = f"""
msg_raw AS (
  SELECT "partition", "offset", "timestamp", value,
         CASE WHEN value IS NOT NULL THEN decode(value) END AS txt
  FROM (SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn FROM message_log) WHERE rn = 1),
msg_obj AS (
  SELECT *, coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false) AS is_object FROM msg_raw),
decoded AS (
  SELECT "partition", "offset",
         CASE WHEN is_object THEN {_ID.format(v="json_extract_string(txt, '$.sender')")} END AS sender_id,
         CASE WHEN is_object THEN {_ID.format(v="json_extract_string(txt, '$.receiver')")} END AS receiver_id,
         CASE WHEN is_object THEN json_extract_string(txt, '$.message') END AS msg_text,
         "timestamp" AS time_stamp
  FROM msg_obj),
words AS (
  SELECT DISTINCT m.w AS word FROM
    (SELECT unnest(words) AS w FROM word_lists WHERE list_name = 'marked') m
    JOIN (SELECT unnest(words) AS w FROM word_lists WHERE list_name = 'vocab') v ON m.w = v.w
  WHERE m.w IS NOT NULL AND m.w <> ''),
tokenized AS (
  SELECT *, list_filter(regexp_split_to_array(msg_text, '{_SEPARATORS}'), lambda x: x <> '') AS toks FROM decoded),
marked AS (
  SELECT *, coalesce(list_has_any(toks, (SELECT list(word) FROM words)), false) AS is_flagged FROM tokenized),
flagged AS (
  SELECT "partition", "offset", sender_id, receiver_id, msg_text, time_stamp, toks FROM marked
  WHERE is_flagged AND sender_id IS NOT NULL AND receiver_id IS NOT NULL AND sender_id <> receiver_id)"""

STRIKES = f"""
pay AS (
  SELECT emp_id, max(salary) AS salary FROM tenure_history
  WHERE status = 'ACTIVE' AND emp_id IS NOT NULL GROUP BY emp_id),
counts AS (
  SELECT f.sender_id AS employee_id, count(*) AS strk_count,
         {_UTC_DAY.format(ts='max(f.time_stamp)')} AS lst_strike_date, p.salary
  FROM flagged f LEFT JOIN pay p ON f.sender_id = p.emp_id GROUP BY f.sender_id, p.salary),
ledger AS (
  SELECT coalesce(l.emp_id, c.employee_id) AS emp_id,
         CAST(CASE WHEN l.emp_id IS NULL THEN c.strk_count
              WHEN c.employee_id IS NULL THEN l.strike_count
              ELSE l.strike_count + c.strk_count END AS BIGINT) AS strike_count,
         CASE WHEN l.emp_id IS NULL THEN c.lst_strike_date
              WHEN c.employee_id IS NULL THEN l.last_strike_date
              ELSE greatest(l.last_strike_date, c.lst_strike_date) END AS last_strike_date,
         CAST(CASE WHEN c.employee_id IS NOT NULL THEN c.salary ELSE l.curr_salary END AS INTEGER) AS curr_salary
  FROM strike_ledger l FULL OUTER JOIN counts c ON l.emp_id = c.employee_id),
strike_history AS (
  SELECT emp_id AS employee_id, CAST(strike_count AS INTEGER) AS strike_count,
         last_strike_date AS strike_date, CAST(curr_salary AS DECIMAL(18,2)) AS original_salary,
         {_cut_cents('curr_salary', 'strike_count')} AS current_salary,
         CASE WHEN strike_count >= 10 THEN 'INACTIVE' ELSE 'ACTIVE' END AS status
  FROM ledger)"""


def _with(*fragments: str) -> str:
    return "WITH " + ",".join(f.strip() for f in fragments) + "\n"


# --- tenure ----------------------------------------------------------------------

ACTIVE_HEADCOUNT = """
SELECT designation, count(*) AS active_count FROM tenure_history WHERE status = 'ACTIVE' GROUP BY designation
"""

TENURE_NORMALIZE = _with(_normalized("norm")) + "SELECT * FROM norm"

TENURE_SCD2_MERGE = _with(_normalized("norm"), _merged("merged", "tenure_history", "norm")) + "SELECT * FROM merged"

_SECOND = "file_time >= TIMESTAMPTZ '2024-04-01 00:00:00+00'"
HEADCOUNT_AFTER_TWO_LOADS = _with(
    _normalized("b1", where=f"WHERE NOT ({_SECOND})"),
    _merged("h1", "tenure_history", "b1"),
    _normalized("b2", where=f"WHERE {_SECOND}"),
    _merged("h2", "h1", "b2"),
) + "SELECT designation, count(*) AS active_count FROM h2 WHERE status = 'ACTIVE' GROUP BY designation"

TENURE_FEED_VALIDATE = f"""
SELECT file_name, line_no, emp_id, start_date, end_date, reason FROM (
  SELECT *, CASE WHEN emp_id IS NULL THEN 'null emp_id'
                 WHEN start_date IS NULL THEN 'null start_date'
                 WHEN {_SEC_DAY.format(s='end_date')} < {_SEC_DAY.format(s='start_date')} THEN 'end before start'
            END AS reason FROM tenure_feed) WHERE reason IS NOT NULL
"""

# --- staff -------------------------------------------------------------------------

_STAFF_VALID = "emp_id IS NOT NULL AND name IS NOT NULL AND age IS NOT NULL"

STAFF_INSERT_NEW = f"""
WITH b AS (
  SELECT emp_id, name, age, row_number() OVER (PARTITION BY emp_id ORDER BY name, age) AS rn
  FROM staff_feed WHERE {_STAFF_VALID})
SELECT emp_id, name, age FROM staff_master
UNION ALL
SELECT emp_id, name, age FROM b WHERE rn = 1 AND emp_id NOT IN (SELECT emp_id FROM staff_master)
"""

STAFF_DAILY_LOAD = f"""
WITH b AS (
  SELECT emp_id, name, age,
         row_number() OVER (PARTITION BY emp_id ORDER BY {_UTC_DAY.format(ts='file_time')}, name, age) AS rn
  FROM staff_feed WHERE {_STAFF_VALID})
SELECT emp_id, name, age FROM staff_master
UNION ALL
SELECT emp_id, name, age FROM b WHERE rn = 1 AND emp_id NOT IN (SELECT emp_id FROM staff_master)
"""

STAFF_CONFLICTS = f"""
SELECT DISTINCT f.emp_id, f.name, f.age, m.name AS stored_name, m.age AS stored_age
FROM staff_feed f JOIN staff_master m ON f.emp_id = m.emp_id
WHERE f.name IS NOT NULL AND f.age IS NOT NULL AND (f.name <> m.name OR f.age <> m.age)
"""

STAFF_FEED_VALIDATE = """
SELECT file_name, line_no, emp_id, name, age, reason FROM (
  SELECT *, CASE WHEN emp_id IS NULL THEN 'null emp_id' WHEN name IS NULL THEN 'null name'
                 WHEN age IS NULL THEN 'null age' END AS reason FROM staff_feed) WHERE reason IS NOT NULL
"""

# --- quotas, holidays, calendar ----------------------------------------------------

QUOTA_YEARLY_LOAD = """
SELECT emp_id, leave_quota, year FROM quota_feed
WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year IS NOT NULL
"""

HOLIDAY_YEARLY_LOAD = "SELECT reason, date FROM holiday_feed WHERE reason IS NOT NULL AND date IS NOT NULL"

WORKING_DAY_CALENDAR = """
WITH d AS (SELECT CAST(range AS DATE) AS day FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
h AS (SELECT DISTINCT date FROM holiday_feed WHERE date IS NOT NULL)
SELECT day, isodow(day) >= 6 AS is_weekend, day IN (SELECT date FROM h) AS is_holiday,
       isodow(day) < 6 AND day NOT IN (SELECT date FROM h) AS is_working_day
FROM d
"""

_WORKING_DAYS = """
wd_{n} AS (
  SELECT CAST(range AS DATE) AS day FROM range(DATE '{as_of}' + 1, DATE '{year_end}' + 1, INTERVAL 1 DAY)
  WHERE isodow(CAST(range AS DATE)) < 6
    AND CAST(range AS DATE) NOT IN (SELECT date FROM holiday_feed WHERE date IS NOT NULL))"""

REMAINING_WORKING_DAYS = _with(_WORKING_DAYS.format(n=1, as_of="2024-06-30", year_end="2024-12-31")) + \
    "SELECT count(*) AS working_days FROM wd_1"


def _excessive(name: str, leaves: str, as_of: str) -> str:
    wd = _WORKING_DAYS.format(n=name, as_of=as_of, year_end=f"{as_of[:4]}-12-31")
    return wd + f""",
{name} AS (
  SELECT emp_id, upcoming_leaves FROM (
    SELECT emp_id, count(DISTINCT date) AS upcoming_leaves FROM {leaves}
    WHERE status <> 'CANCELLED' AND date > DATE '{as_of}' AND date IN (SELECT day FROM wd_{name})
    GROUP BY emp_id)
  WHERE upcoming_leaves / (SELECT nullif(count(*), 0) FROM wd_{name}) * 100 > 8)"""


# --- leaves ------------------------------------------------------------------------

LEAVE_FEED_VALIDATE = """
SELECT file_name, file_time, line_no, emp_id, date, status, reason FROM (
  SELECT *, CASE WHEN emp_id IS NULL THEN 'null emp_id'
                 WHEN date IS NULL OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                      OR TRY_CAST(date AS DATE) IS NULL THEN 'bad date'
                 WHEN status IS NULL THEN 'null status' END AS reason
  FROM leave_feed) WHERE reason IS NOT NULL
"""

LEAVE_LAST_WRITE_WINS = _with(LEAVES_LOADED) + "SELECT * FROM lv_last"
LEAVE_DAILY_LOAD = _with(LEAVES_LOADED) + "SELECT * FROM lv_loaded"

EXCESSIVE_UPCOMING_LEAVE = _with(LEAVES_LOADED, _excessive("ex", "lv_loaded", "2024-06-30")) + "SELECT * FROM ex"
UPCOMING_LEAVE_REPORT_JOB = EXCESSIVE_UPCOMING_LEAVE

_EARLY = LEAVES_LOADED.replace("lv_", "early_").replace(
    "FROM leave_feed", "FROM leave_feed WHERE file_time < TIMESTAMPTZ '2024-04-01 00:00:00+00'").replace(
    "\n  WHERE emp_id IS NOT NULL", "\n  AND emp_id IS NOT NULL")
REPORT_MERGE_UPCOMING = _with(
    LEAVES_LOADED, _EARLY, _excessive("fresh", "lv_loaded", "2024-06-30"),
    _excessive("stored", "early_loaded", "2024-03-31"),
) + """
SELECT emp_id, upcoming_leaves FROM fresh
UNION ALL
SELECT emp_id, upcoming_leaves FROM stored WHERE emp_id NOT IN (SELECT emp_id FROM fresh)
"""

_QUOTA_USAGE = """
q AS (SELECT DISTINCT emp_id, year, leave_quota FROM quota_feed
      WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year = 2024),
t AS (SELECT emp_id, count(*) AS total_leaves_taken FROM lv_loaded
      WHERE status = 'ACTIVE' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY emp_id),
usage AS (
  SELECT q.emp_id, q.year, q.leave_quota, t.total_leaves_taken,
         CAST(t.total_leaves_taken / nullif(q.leave_quota, 0) * 100 AS DOUBLE) AS percentage_used
  FROM q JOIN t ON q.emp_id = t.emp_id)"""

QUOTA_USAGE = _with(LEAVES_LOADED, _QUOTA_USAGE) + "SELECT * FROM usage WHERE percentage_used > 80"
QUOTA_USAGE_REPORT_JOB = QUOTA_USAGE
QUOTA_ALERT_LINES = _with(LEAVES_LOADED, _QUOTA_USAGE) + """
SELECT 'emp_id=' || emp_id || ' year=' || year || ' used=' || total_leaves_taken || ' quota=' || leave_quota AS line
FROM usage WHERE percentage_used > 80
"""

LEAVE_BALANCE = _with(LEAVES_LOADED) + """
, q AS (SELECT emp_id, year, max(leave_quota) AS leave_quota FROM quota_feed
        WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year IS NOT NULL GROUP BY emp_id, year),
t AS (SELECT emp_id, year(date) AS year, count(*) AS taken FROM lv_loaded WHERE status = 'ACTIVE'
      GROUP BY emp_id, year(date))
SELECT q.emp_id, q.year, q.leave_quota, coalesce(t.taken, 0) AS taken,
       CAST(q.leave_quota - coalesce(t.taken, 0) AS BIGINT) AS remaining
FROM q LEFT JOIN t ON q.emp_id = t.emp_id AND q.year = t.year
"""

DAILY_ABSENCE_COUNT = _with(LEAVES_LOADED) + """
SELECT date AS day, count(DISTINCT emp_id) AS absent FROM lv_loaded WHERE status = 'ACTIVE' GROUP BY date
"""

CANCELLATION_RATE = _with(LEAVES_LOADED) + """
SELECT emp_id, count(*) AS requested, count(*) FILTER (WHERE status = 'CANCELLED') AS cancelled,
       CAST(count(*) FILTER (WHERE status = 'CANCELLED') AS DOUBLE) / count(*) AS rate
FROM lv_last GROUP BY emp_id
"""

BRIDGE_DAY_LEAVES = _with(LEAVES_LOADED) + """
, h AS (SELECT DISTINCT date FROM holiday_feed WHERE date IS NOT NULL)
SELECT emp_id, count(DISTINCT date) AS bridge_days FROM lv_loaded
WHERE status = 'ACTIVE' AND isodow(date) < 6 AND date NOT IN (SELECT date FROM h)
  AND (date - 1 IN (SELECT date FROM h) OR date + 1 IN (SELECT date FROM h))
GROUP BY emp_id
"""

# --- files and quality ----------------------------------------------------------------

_FEED_FILES = " UNION ALL ".join(
    f"SELECT '{f}' AS feed, file_name, file_time FROM {f}"
    for f in ("staff_feed", "tenure_feed", "quota_feed", "holiday_feed", "leave_feed"))

OLDEST_BATCH_FILES = f"""
WITH f AS ({_FEED_FILES}),
d AS (SELECT feed, min({_UTC_DAY.format(ts='file_time')}) AS file_day FROM f GROUP BY feed)
SELECT DISTINCT f.feed, f.file_name, d.file_day, f.file_time
FROM f JOIN d ON f.feed = d.feed AND {_UTC_DAY.format(ts='f.file_time')} = d.file_day
"""

LATEST_FILE_PER_FEED = f"""
WITH f AS ({_FEED_FILES}),
top AS (SELECT feed, file_name, file_time FROM (
  SELECT feed, file_name, file_time,
         row_number() OVER (PARTITION BY feed ORDER BY file_time DESC, file_name DESC) AS rn FROM f) WHERE rn = 1)
SELECT t.feed, t.file_name, t.file_time,
       (SELECT count(*) FROM f WHERE f.feed = t.feed AND f.file_name = t.file_name) AS rows
FROM top t
"""

NULL_VIOLATIONS = """
SELECT * FROM (
  SELECT 'staff_feed' AS table_name, 'emp_id' AS column_name, count(*) FILTER (WHERE emp_id IS NULL) AS nulls FROM staff_feed
  UNION ALL SELECT 'staff_feed', 'name', count(*) FILTER (WHERE name IS NULL) FROM staff_feed
  UNION ALL SELECT 'staff_feed', 'age', count(*) FILTER (WHERE age IS NULL) FROM staff_feed
  UNION ALL SELECT 'quota_feed', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM quota_feed
  UNION ALL SELECT 'quota_feed', 'leave_quota', count(*) FILTER (WHERE leave_quota IS NULL) FROM quota_feed
  UNION ALL SELECT 'quota_feed', 'year', count(*) FILTER (WHERE year IS NULL) FROM quota_feed
  UNION ALL SELECT 'holiday_feed', 'reason', count(*) FILTER (WHERE reason IS NULL) FROM holiday_feed
  UNION ALL SELECT 'holiday_feed', 'date', count(*) FILTER (WHERE date IS NULL) FROM holiday_feed
  UNION ALL SELECT 'leave_feed', 'emp_id', count(*) FILTER (WHERE emp_id IS NULL) FROM leave_feed
  UNION ALL SELECT 'leave_feed', 'date', count(*) FILTER (WHERE date IS NULL
      OR NOT regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') OR TRY_CAST(date AS DATE) IS NULL) FROM leave_feed
  UNION ALL SELECT 'leave_feed', 'status', count(*) FILTER (WHERE status IS NULL) FROM leave_feed
) WHERE nulls > 0
"""


def _repeats(table: str, keys: list[str], required: list[str]) -> str:
    cond = " AND ".join(f"{k} IS NOT NULL" for k in required)
    k = ", ".join(keys)
    return (f"SELECT '{table}' AS table_name, count(*) AS repeated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS rows "
            f"FROM (SELECT {k}, count(*) AS n FROM {table} WHERE {cond} GROUP BY {k} HAVING count(*) > 1)")


KEY_VIOLATIONS = "\nUNION ALL\n".join([
    _repeats("staff_feed", ["emp_id"], ["emp_id"]),
    _repeats("quota_feed", ["emp_id", "year"], ["emp_id", "year"]),
    _repeats("holiday_feed", ["date"], ["date"]),
    _repeats("leave_feed", ["emp_id", "date"], ["emp_id", "date"]),
    _repeats("leave_register", ["emp_id", "date"], ["emp_id", "date"]),
    _repeats("tenure_history", ["emp_id", "start_date", "end_date"], ["emp_id", "start_date"]),
])

# --- messages --------------------------------------------------------------------------

MESSAGE_DECODE = _with(MESSAGES.split("words AS")[0].rstrip().rstrip(",")) + "SELECT * FROM decoded"

MESSAGE_DECODE_QUARANTINE = _with(MESSAGES.split("decoded AS")[0].rstrip().rstrip(",")) + f"""
SELECT "partition", "offset", "timestamp", reason FROM (
  SELECT *, CASE WHEN value IS NULL THEN 'null value'
                 WHEN NOT is_object THEN 'bad json'
                 WHEN ({_ID.format(v="json_extract_string(txt, '$.sender')")}) IS NULL THEN 'bad sender'
                 WHEN ({_ID.format(v="json_extract_string(txt, '$.receiver')")}) IS NULL THEN 'bad receiver'
            END AS reason FROM msg_obj) WHERE reason IS NOT NULL
"""

REDELIVERED_RECORDS = """
SELECT "partition", "offset", count(*) AS copies FROM message_log GROUP BY "partition", "offset" HAVING count(*) > 1
"""

FLAG_WORD_SET = _with(MESSAGES) + "SELECT word FROM words"

FLAG_MESSAGES = _with(MESSAGES) + "SELECT sender_id, receiver_id, msg_text, time_stamp FROM flagged"

FLAGGED_WORD_HITS = _with(MESSAGES) + """
SELECT word, count(*) AS messages FROM (
  SELECT DISTINCT f."partition", f."offset", w.word FROM flagged f, unnest(f.toks) AS u(tok)
  JOIN words w ON w.word = u.tok)
GROUP BY word
"""

SENDER_FLAG_RATE = _with(MESSAGES) + """
SELECT sender_id, count(*) AS messages, count(*) FILTER (WHERE is_flagged) AS flagged,
       CAST(count(*) FILTER (WHERE is_flagged) AS DOUBLE) / count(*) AS flag_rate
FROM marked WHERE sender_id IS NOT NULL GROUP BY sender_id
"""

FLAGGED_PAIR_COUNTS = _with(MESSAGES) + """
SELECT sender_id, receiver_id, count(*) AS messages, min(time_stamp) AS first_at, max(time_stamp) AS last_at
FROM flagged GROUP BY sender_id, receiver_id
"""

MESSAGE_RETENTION = _with(MESSAGES) + f"""
SELECT sender_id, receiver_id, msg_text, time_stamp FROM flagged
WHERE time_stamp IS NULL OR {_UTC_DAY.format(ts='time_stamp')} >= DATE '2024-06-01'
"""

MESSAGE_ARCHIVE_JOB = _with(MESSAGES) + f"""
SELECT sender_id, receiver_id, msg_text, time_stamp, strftime({_UTC_DAY.format(ts='time_stamp')}, '%Y-%m-%d') AS date
FROM flagged WHERE {_UTC_DAY.format(ts='time_stamp')} < DATE '2024-06-01'
"""

# --- strikes -----------------------------------------------------------------------------

STRIKE_COUNTS = _with(MESSAGES, STRIKES) + "SELECT * FROM counts"
STRIKE_ACCUMULATE = _with(MESSAGES, STRIKES) + "SELECT * FROM ledger"
STRIKE_LEDGER_PURGE = _with(MESSAGES, STRIKES) + "SELECT * FROM ledger WHERE NOT (strike_count = 0 OR strike_count >= 10)"
STRIKE_HISTORY_UPSERT = _with(MESSAGES, STRIKES) + "SELECT * FROM strike_history"

SALARY_LADDER = _with(MESSAGES, STRIKES) + "SELECT employee_id, strike_count, " + ", ".join(
    f"CAST(CASE WHEN strike_count >= {n} THEN ROUND(CAST(original_salary AS DECIMAL(20,2)) * "
    f"CAST({Decimal('0.9') ** n} AS DECIMAL({n + 1},{n})), 2) ELSE 0 END "
    f"AS DECIMAL(18,2)) AS sc_{n}" for n in range(1, 10)) + " FROM strike_history"

STRIKE_TERMINATE_TIMEFRAMES = _with(MESSAGES, STRIKES) + """
SELECT h.emp_id, h.designation, h.start_date,
       CASE WHEN h.status = 'ACTIVE' AND x.emp_id IS NOT NULL THEN DATE '2024-06-30' ELSE h.end_date END AS end_date,
       h.salary,
       CASE WHEN h.status = 'ACTIVE' AND x.emp_id IS NOT NULL THEN 'INACTIVE' ELSE h.status END AS status
FROM tenure_history h LEFT JOIN (SELECT DISTINCT emp_id FROM ledger WHERE strike_count >= 10) x ON h.emp_id = x.emp_id
"""

TOP_OFFENDERS = _with(MESSAGES, STRIKES) + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY strike_count DESC, emp_id ASC) AS INTEGER) AS rank,
         emp_id, strike_count, last_strike_date FROM ledger) WHERE rank <= 20
"""

STRIKE_TERMINATION_LIST = _with(MESSAGES, STRIKES) + """
, role AS (
  SELECT emp_id, designation, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
    FROM tenure_history WHERE status = 'ACTIVE' AND emp_id IS NOT NULL) WHERE rn = 1)
SELECT l.emp_id, l.strike_count, l.last_strike_date, r.designation, r.salary, DATE '2024-06-30' AS terminated_on
FROM ledger l LEFT JOIN role r ON l.emp_id = r.emp_id WHERE l.strike_count >= 10
"""

STRIKE_COOLDOWN = f"""
SELECT emp_id, strike_count,
       CASE WHEN DATE '2024-01-15' - last_strike_date = 30 THEN DATE '2024-01-15' ELSE last_strike_date END
         AS last_strike_date,
       curr_salary,
       CASE WHEN DATE '2024-01-15' - last_strike_date = 30 THEN {_cut_cents('curr_salary', 'strike_count')} END
         AS new_salary
FROM strike_ledger
"""

RECOVER_BASE_SALARY = """
SELECT emp_id, strike_count,
       CAST(CASE WHEN curr_salary IS NULL THEN NULL
            WHEN strike_count <= 0 THEN CAST(curr_salary AS DECIMAL(18,2))
            ELSE CAST((num // den) + CASE WHEN 2 * (num % den) >= den THEN 1 ELSE 0 END AS DECIMAL(38,0)) / 100
       END AS DECIMAL(18,2)) AS base_salary
FROM (SELECT *, CAST(curr_salary AS HUGEINT) * CAST(pow(10, strike_count + 2) AS HUGEINT) AS num,
             CAST(pow(9, strike_count) AS HUGEINT) AS den FROM strike_ledger)
"""


# --- streams (final tables after the whole log or feed is read) ------------------------

MESSAGE_FLAG_STREAM = FLAG_MESSAGES
STRIKE_LEDGER_STREAM = STRIKE_ACCUMULATE
LEAVE_UPSERT_STREAM = LEAVE_DAILY_LOAD

MESSAGE_DEDUP_STREAM = """
SELECT "partition", "offset", "timestamp", value FROM (
  SELECT *, row_number() OVER (PARTITION BY "partition", "offset") AS rn FROM message_log) WHERE rn = 1
"""

DAILY_FLAG_COUNTS_STREAM = _with(MESSAGES) + f"""
SELECT {_UTC_DAY.format(ts='time_stamp')} AS day, count(*) AS flagged, count(DISTINCT sender_id) AS senders
FROM flagged GROUP BY 1
"""

HOURLY_MESSAGE_WINDOWS_STREAM = _with(MESSAGES) + """
SELECT time_bucket(INTERVAL 1 HOUR, d.time_stamp) AS window_start, count(*) AS messages,
       count(f."offset") AS flagged
FROM decoded d LEFT JOIN flagged f ON d."partition" = f."partition" AND d."offset" = f."offset"
GROUP BY 1
"""

SENDER_BURST_SESSIONS_STREAM = _with(MESSAGES.split("words AS")[0].rstrip().rstrip(",")) + """
, ev AS (
  SELECT sender_id, time_stamp,
         lag(time_stamp) OVER (PARTITION BY sender_id ORDER BY time_stamp) AS prev
  FROM decoded WHERE sender_id IS NOT NULL),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR time_stamp - prev >= INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
            OVER (PARTITION BY sender_id ORDER BY time_stamp ROWS UNBOUNDED PRECEDING) AS sid
  FROM ev)
SELECT sender_id, min(time_stamp) AS session_start, max(time_stamp) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS messages
FROM marked GROUP BY sender_id, sid HAVING count(*) >= 5
"""


# --- the tenure history after applying the feed day by day --------------------------
# An open row is closed by the next batch (UTC day of file_time) of its employee
# that has a start date, at that batch's earliest start; any later batch at all
# marks it INACTIVE.  Stored rows count as coming before every batch.

TENURE_REPLAYED = f"""
rp_dated AS (
  SELECT emp_id, designation,
         {_SEC_DAY.format(s='start_date')} AS start_date,
         {_SEC_DAY.format(s='end_date')} AS end_date,
         salary,
         CASE WHEN end_date IS NULL THEN 'ACTIVE' ELSE 'INACTIVE' END AS status,
         CAST(datediff('day', DATE '1970-01-01', {_UTC_DAY.format(ts='file_time')}) AS BIGINT) AS b
  FROM tenure_feed),
rp_norm AS (
  SELECT emp_id, designation, start_date, end_date, salary, status, b FROM (
    SELECT *, row_number() OVER (PARTITION BY b, emp_id, end_date IS NULL
              ORDER BY salary DESC NULLS LAST, start_date DESC NULLS LAST, designation ASC NULLS LAST) AS rn
    FROM rp_dated) WHERE end_date IS NOT NULL OR rn = 1),
rp_rows AS (
  SELECT emp_id, designation, start_date, end_date, salary, status, CAST(-1000000000 AS BIGINT) AS b,
         false AS from_feed FROM tenure_history
  UNION ALL
  SELECT emp_id, designation, start_date, end_date, salary, status, b, true FROM rp_norm),
rp_close AS (
  SELECT *, CASE WHEN from_feed THEN min(start_date) OVER (PARTITION BY emp_id, b) END AS close_at
  FROM rp_rows WHERE emp_id IS NOT NULL),
rp_next AS (
  SELECT *,
         first_value(close_at IGNORE NULLS) OVER (PARTITION BY emp_id ORDER BY b
             RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_close,
         count(CASE WHEN from_feed THEN 1 END) OVER (PARTITION BY emp_id ORDER BY b
             RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS later
  FROM rp_close),
rp_all AS (
  SELECT emp_id, designation, start_date,
         CASE WHEN later > 0 AND end_date IS NULL THEN next_close ELSE end_date END AS end_date,
         salary,
         CASE WHEN later > 0 AND end_date IS NULL THEN 'INACTIVE' ELSE status END AS status
  FROM rp_next
  UNION ALL
  SELECT emp_id, designation, start_date, end_date, salary, status FROM rp_rows WHERE emp_id IS NULL),
replayed AS (
  SELECT emp_id, designation, start_date, end_date, salary, status FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id, start_date, end_date
              ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST, status ASC NULLS LAST) AS rn
    FROM rp_all) WHERE rn = 1)"""

_STAFF_LOADED = f"""
staff_batch AS (
  SELECT emp_id, name, age,
         row_number() OVER (PARTITION BY emp_id ORDER BY {_UTC_DAY.format(ts='file_time')}, name, age) AS rn
  FROM staff_feed WHERE {_STAFF_VALID}),
employees AS (
  SELECT emp_id, name, age FROM staff_master
  UNION ALL
  SELECT emp_id, name, age FROM staff_batch WHERE rn = 1 AND emp_id NOT IN (SELECT emp_id FROM staff_master))"""

TENURE_DAILY_LOAD = _with(TENURE_REPLAYED) + "SELECT * FROM replayed"

HEADCOUNT_REPORT_JOB = _with(TENURE_REPLAYED) + """
SELECT designation, count(*) AS active_count FROM replayed WHERE status = 'ACTIVE' GROUP BY designation
"""

REPORT_MERGE_HEADCOUNT = _with(TENURE_REPLAYED) + """
, fresh AS (SELECT designation, count(*) AS active_count FROM replayed WHERE status = 'ACTIVE' GROUP BY designation),
stored AS (SELECT designation, count(*) AS active_count FROM tenure_history WHERE status = 'ACTIVE'
           GROUP BY designation)
SELECT designation, active_count FROM fresh
UNION ALL
SELECT designation, active_count FROM stored s
WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.designation IS NOT DISTINCT FROM s.designation)
"""

SALARY_CHANGE_LOG = _with(TENURE_REPLAYED) + """
SELECT emp_id, start_date, end_date, designation, salary, prev_salary,
       CASE WHEN prev_salary <> 0 THEN CAST((salary - prev_salary) AS DOUBLE) / prev_salary * 100 END AS change_pct
FROM (SELECT *, lag(salary) OVER (PARTITION BY emp_id ORDER BY start_date ASC, end_date ASC NULLS LAST,
                                  salary ASC, designation ASC NULLS LAST) AS prev_salary
      FROM replayed WHERE emp_id IS NOT NULL AND start_date IS NOT NULL AND salary IS NOT NULL)
"""

MONTHLY_HEADCOUNT_SERIES = _with(TENURE_REPLAYED) + """
, m AS (SELECT unnest([DATE '2024-01-31', DATE '2024-02-29', DATE '2024-03-31', DATE '2024-04-30',
                       DATE '2024-05-31', DATE '2024-06-30']) AS month_end)
SELECT m.month_end, r.designation, count(DISTINCT r.emp_id) AS headcount
FROM replayed r JOIN m ON r.start_date <= m.month_end AND (r.end_date IS NULL OR r.end_date > m.month_end)
GROUP BY m.month_end, r.designation
"""

DESIGNATION_TENURE_STATS = _with(TENURE_REPLAYED) + """
SELECT designation, count(*) AS spells, avg(end_date - start_date) AS avg_days,
       CAST(max(end_date - start_date) AS INTEGER) AS max_days
FROM replayed WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
GROUP BY designation
"""

TENURE_INTERVAL_AUDIT = _with(TENURE_REPLAYED) + """
, r AS (SELECT row_number() OVER () AS id, * FROM replayed WHERE emp_id IS NOT NULL AND start_date IS NOT NULL),
spans AS (SELECT id, emp_id, start_date, coalesce(end_date, DATE '9999-12-31') AS stop FROM r
          WHERE end_date IS NULL OR end_date > start_date)
SELECT emp_id, 'open rows' AS issue, count(*) AS rows FROM r WHERE end_date IS NULL GROUP BY emp_id HAVING count(*) > 1
UNION ALL SELECT emp_id, 'empty', count(*) FROM r WHERE end_date = start_date GROUP BY emp_id
UNION ALL SELECT emp_id, 'negative', count(*) FROM r WHERE end_date < start_date GROUP BY emp_id
UNION ALL SELECT a.emp_id, 'overlap', count(DISTINCT a.id) FROM spans a JOIN spans b
  ON a.emp_id = b.emp_id AND a.id <> b.id AND a.start_date < b.stop AND b.start_date < a.stop
  GROUP BY a.emp_id
"""

SALARY_AS_OF = _with(TENURE_REPLAYED) + """
SELECT emp_id, designation, salary FROM (
  SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
  FROM replayed WHERE emp_id IS NOT NULL AND start_date <= DATE '2024-03-31'
    AND (end_date IS NULL OR end_date > DATE '2024-03-31')) WHERE rn = 1
"""

_BEST_ACTIVE = """
best AS (
  SELECT emp_id, designation, salary FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id ORDER BY salary DESC NULLS LAST, designation ASC NULLS LAST) AS rn
    FROM replayed WHERE status = 'ACTIVE' AND emp_id IS NOT NULL) WHERE rn = 1)"""

CURRENT_ROSTER = _with(TENURE_REPLAYED, _STAFF_LOADED, _BEST_ACTIVE) + """
SELECT e.emp_id, e.name, e.age, b.designation, b.salary, b.emp_id IS NOT NULL AS active
FROM employees e LEFT JOIN best b ON e.emp_id = b.emp_id
"""

EMPLOYEE_YEAR_FACT = _with(TENURE_REPLAYED, LEAVES_LOADED, MESSAGES, STRIKES) + f"""
, q AS (SELECT emp_id, max(leave_quota) AS leave_quota FROM quota_feed
        WHERE emp_id IS NOT NULL AND leave_quota IS NOT NULL AND year = 2024 GROUP BY emp_id),
p AS (SELECT emp_id, max(salary) AS salary FROM replayed WHERE status = 'ACTIVE' AND emp_id IS NOT NULL
      GROUP BY emp_id),
t AS (SELECT emp_id, count(*) AS n FROM lv_loaded
      WHERE status = 'ACTIVE' AND date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' GROUP BY emp_id),
f AS (SELECT q.emp_id, 2024 AS year, p.salary, CAST(coalesce(l.strike_count, 0) AS BIGINT) AS strike_count,
             q.leave_quota, CAST(coalesce(t.n, 0) AS BIGINT) AS total_leaves_taken
      FROM q LEFT JOIN p ON q.emp_id = p.emp_id LEFT JOIN ledger l ON q.emp_id = l.emp_id
      LEFT JOIN t ON q.emp_id = t.emp_id)
SELECT emp_id, year, salary, {_cut_cents('salary', 'strike_count')} AS current_salary, strike_count,
       leave_quota, total_leaves_taken FROM f
"""

SILVER_CSV_EXPORT = _with(TENURE_REPLAYED, _STAFF_LOADED, LEAVES_LOADED) + """
SELECT 'employees' AS table_name, count(*) AS rows FROM employees
UNION ALL SELECT 'timeframes', count(*) FROM replayed
UNION ALL SELECT 'leaves', count(*) FROM lv_loaded
"""


DAILY_STRIKE_CYCLE = _with(MESSAGES, """
flagged_day AS (
  SELECT * FROM flagged
  WHERE time_stamp >= TIMESTAMPTZ '2024-03-14 00:00:00+00' AND time_stamp < TIMESTAMPTZ '2024-03-15 00:00:00+00')""",
    STRIKES.replace("FROM flagged f LEFT JOIN pay", "FROM flagged_day f LEFT JOIN pay")) + """
SELECT emp_id, strike_count,
       CASE WHEN DATE '2024-03-15' - last_strike_date = 30 THEN DATE '2024-03-15' ELSE last_strike_date END
         AS last_strike_date,
       curr_salary
FROM ledger WHERE NOT (strike_count = 0 OR strike_count >= 10)
"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    names = [
        "active_headcount", "tenure_normalize", "tenure_scd2_merge", "headcount_after_two_loads",
        "tenure_feed_validate", "staff_insert_new", "staff_daily_load", "staff_conflicts",
        "staff_feed_validate", "quota_yearly_load", "holiday_yearly_load", "working_day_calendar",
        "remaining_working_days", "leave_feed_validate", "leave_last_write_wins", "leave_daily_load",
        "excessive_upcoming_leave", "upcoming_leave_report_job", "report_merge_upcoming", "quota_usage",
        "quota_usage_report_job", "quota_alert_lines", "leave_balance", "daily_absence_count",
        "cancellation_rate", "bridge_day_leaves", "oldest_batch_files", "latest_file_per_feed",
        "null_violations", "key_violations", "message_decode", "message_decode_quarantine",
        "redelivered_records", "flag_word_set", "flag_messages", "flagged_word_hits", "sender_flag_rate",
        "flagged_pair_counts", "message_retention", "message_archive_job", "strike_counts",
        "strike_accumulate", "strike_ledger_purge", "strike_history_upsert", "salary_ladder",
        "strike_terminate_timeframes", "top_offenders", "strike_termination_list", "strike_cooldown",
        "recover_base_salary", "message_flag_stream", "strike_ledger_stream", "leave_upsert_stream",
        "message_dedup_stream", "daily_flag_counts_stream", "hourly_message_windows_stream",
        "sender_burst_sessions_stream", "tenure_daily_load", "headcount_report_job",
        "report_merge_headcount", "salary_change_log", "monthly_headcount_series",
        "designation_tenure_stats", "tenure_interval_audit", "salary_as_of", "current_roster",
        "employee_year_fact", "silver_csv_export", "daily_strike_cycle",
    ]
    return {n: globals()[n.upper()] for n in names}
