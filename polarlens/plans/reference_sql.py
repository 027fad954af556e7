"""Reference SQL for the jobs, in DuckDB's dialect, used as an independent check.

Each constant states what one job returns, over the five input tables
registered as views under their own names.  The SQL is written
differently from the Spark plans on purpose (lists and subscripts instead
of explode and joins, one statement per job), so agreement between the
two is evidence that both follow the rules.  Regular expressions are the
same strings the Spark code uses; they avoid look-around, which RE2 lacks.
"""

from __future__ import annotations

from polarlens.functions.rules import SELECTION_TERMS, TOPIC_LABELS, TOPIC_RULES
from polarlens.functions.text import (
    EMOJI_SCAN_PATTERN,
    END_PUNCTUATION_PATTERN,
    MENTION_PATTERN,
    RETWEET_PATTERN,
    TAG_PATTERN,
    WHITESPACE_PATTERN,
)


def lit(s: str) -> str:
    """SQL string literal."""
    return "'" + s.replace("'", "''") + "'"


def contains_any(col: str, terms) -> str:
    return "(" + " OR ".join(f"contains(lower({col}), {lit(t)})" for t in terms) + ")"


def clean(col: str) -> str:
    return (
        f"regexp_replace(regexp_replace({col}, {lit(EMOJI_SCAN_PATTERN)}, '\\1', 'g'), "
        f"{lit(TAG_PATTERN)}, '', 'g')"
    )


def token_list(col: str) -> str:
    stripped = f"regexp_replace(x, {lit(END_PUNCTUATION_PATTERN)}, '', 'g')"
    return (
        f"list_transform(list_filter(regexp_split_to_array({col}, {lit(WHITESPACE_PATTERN)}), "
        f"lambda x: x <> ''), lambda x: CASE WHEN length({stripped}) <= 2 THEN x ELSE {stripped} END)"
    )


TOPIC_CASE = (
    "CASE "
    + " ".join(f"WHEN {contains_any('value', terms)} THEN {topic}" for topic, terms in TOPIC_RULES)
    + " END"
)

TOPICS_CTE = "topics(id, value) AS (VALUES " + ", ".join(
    f"({i + 1}, {lit(v)})" for i, v in enumerate(TOPIC_LABELS)
) + ")"

# Tweets carrying a hashtag that contains a selection term.
SELECTED_CTE = f"""selected AS (
  SELECT * FROM tweets WHERE id IN (
    SELECT th.tweet_id FROM tweet_hashtags th JOIN hashtags h ON th.hashtag_id = h.id
    WHERE {contains_any('h.value', SELECTION_TERMS)}))"""

_UPPER = "upper(x) = x AND lower(x) <> x"


def sentiment_ctes(source: str, name: str = "sentiment") -> str:
    """CTEs scoring the cleaned ``content`` of every row of ``source``; the last is ``name``."""
    steps = [
        f"""{name}_feat AS (
  SELECT id, txt IS NULL AS is_null, tk, list_transform(tk, lambda x: lower(x)) AS lw,
         coalesce(len(tk), 0) AS n,
         coalesce(list_bool_or(list_transform(tk, lambda x: {_UPPER})), false)
           AND NOT coalesce(list_bool_and(list_transform(tk, lambda x: {_UPPER})), true) AS capdiff,
         coalesce(list_position(list_transform(tk, lambda x: lower(x)), 'but'), 0) AS but,
         CAST(CAST(least(len(regexp_extract_all(txt, '!')), 4) AS DECIMAL(18,12)) * 0.292
           + CASE WHEN len(regexp_extract_all(txt, '\\?')) > 3 THEN 0.96
                  WHEN len(regexp_extract_all(txt, '\\?')) > 1
                    THEN len(regexp_extract_all(txt, '\\?')) * 0.18 ELSE 0 END
           AS DECIMAL(18,12)) AS e
  FROM (SELECT id, txt, {token_list('txt')} AS tk
        FROM (SELECT id, {clean('content')} AS txt FROM {source})))""",
        f"""{name}_rows AS (
  SELECT id, capdiff, but, i, lw[i] AS w, tk[i] AS raw,
         CASE WHEN i > 1 THEN lw[i - 1] END AS w1,
         CASE WHEN i > 2 THEN lw[i - 2] END AS w2,
         CASE WHEN i > 3 THEN lw[i - 3] END AS w3
  FROM (SELECT *, generate_subscripts(lw, 1) AS i FROM {name}_feat))""",
        f"""{name}_v0 AS (
  SELECT r.*, CAST(l.valence AS DECIMAL(18,12)) AS v0,
         m1.boost AS b1, m1.negates AS n1, m2.boost AS b2, m2.negates AS n2,
         m3.boost AS b3, m3.negates AS n3
  FROM {name}_rows r JOIN lexicon l ON l.token = r.w AND l.valence <> 0
  LEFT JOIN lexicon m1 ON m1.token = r.w1
  LEFT JOIN lexicon m2 ON m2.token = r.w2
  LEFT JOIN lexicon m3 ON m3.token = r.w3)""",
        f"""{name}_v1 AS (
  SELECT *, CAST(v0 + sign(v0) * CASE WHEN capdiff AND upper(raw) = raw AND lower(raw) <> raw
                                      THEN 0.733 ELSE 0 END AS DECIMAL(18,12)) AS v1
  FROM {name}_v0)""",
    ]
    prev = "v1"
    # Each step names the value before it at most twice, so inlined steps stay small.
    for k, factor in ((1, "1"), (2, "0.95"), (3, "0.9")):
        b = f"CAST(CAST(coalesce(b{k}, 0) AS DECIMAL(18,12)) * {factor} AS DECIMAL(18,12))"
        steps.append(
            f"""{name}_b{k} AS (
  SELECT *, CAST({prev} + sign({prev}) * {b} AS DECIMAL(18,12)) AS vb{k}
  FROM {steps[-1].split(' AS (')[0]})"""
        )
        steps.append(
            f"""{name}_n{k} AS (
  SELECT *, CAST(vb{k} * CASE WHEN coalesce(n{k}, false) THEN -0.74 ELSE 1 END AS DECIMAL(18,12)) AS vn{k}
  FROM {name}_b{k})"""
        )
        prev = f"vn{k}"
    steps.append(
        f"""{name}_sums AS (
  SELECT id, sum(v) AS s, sum(CASE WHEN v > 0 THEN v + 1 END) AS p,
         sum(CASE WHEN v < 0 THEN 1 - v END) AS ng, count(CASE WHEN v <> 0 THEN 1 END) AS nz
  FROM (SELECT id, CAST(vn3 * CASE WHEN but > 0 AND i < but THEN 0.5
                                    WHEN but > 0 AND i > but THEN 1.5 ELSE 1 END AS DECIMAL(18,12)) AS v
        FROM {name}_n3)
  GROUP BY id)"""
    )
    steps.append(
        f"""{name}_parts AS (
  SELECT id, is_null, CAST(CASE WHEN s > 0 THEN s + e WHEN s < 0 THEN s - e ELSE s END AS DOUBLE) AS sd,
         CASE WHEN p > ng THEN p + e ELSE p END AS pp,
         CASE WHEN ng > p THEN ng + e ELSE ng END AS nn,
         CAST(n - nz AS DECIMAL(28,12)) AS zz
  FROM (SELECT f.id, f.is_null, f.e, f.n, coalesce(s.s, 0) AS s, coalesce(s.p, 0) AS p,
               coalesce(s.ng, 0) AS ng, coalesce(s.nz, 0) AS nz
        FROM {name}_feat f LEFT JOIN {name}_sums s ON s.id = f.id))"""
    )

    def share(x: str) -> str:
        tt = "(pp + nn + zz)"
        return (
            f"CASE WHEN {tt} = 0 THEN 0.0 ELSE CAST((2000 * CAST({x} * 1000000000000 AS HUGEINT) "
            f"+ CAST({tt} * 1000000000000 AS HUGEINT)) // (2 * CAST({tt} * 1000000000000 AS HUGEINT)) "
            f"AS DOUBLE) / 1000.0 END"
        )

    steps.append(
        f"""{name} AS (
  SELECT id,
         CASE WHEN NOT is_null THEN {share('nn')} END AS neg,
         CASE WHEN NOT is_null THEN {share('zz')} END AS neu,
         CASE WHEN NOT is_null THEN {share('pp')} END AS pos,
         CASE WHEN NOT is_null THEN round(sd / sqrt(sd * sd + 15), 4) END AS compound
  FROM {name}_parts)"""
    )
    return ",\n".join(steps)


SCORED_CTE = """scored AS (
  SELECT t.id, t.content, t.author_id, t.happened_at, s.neg, s.neu, s.pos, s.compound
  FROM tweets t LEFT JOIN sentiment s ON s.id = t.id)"""

LINKS_CTE = f"""htopic AS (SELECT id AS hashtag_id, {TOPIC_CASE} AS conspiracy_id FROM hashtags),
links AS (
  SELECT DISTINCT th.tweet_id, h.conspiracy_id
  FROM tweet_hashtags th JOIN htopic h ON th.hashtag_id = h.hashtag_id
  JOIN scored t ON t.id = th.tweet_id
  WHERE h.conspiracy_id IS NOT NULL AND t.compound IS NOT NULL)"""

WEEKLY_CTE = """weekly AS (
  SELECT CAST(week(t.happened_at) AS INTEGER) AS week, CAST(year(t.happened_at) AS INTEGER) AS year,
         CAST(l.conspiracy_id AS INTEGER) AS conspiracy_id, count(*) AS tweet_count,
         count(*) FILTER (WHERE abs(t.compound) > 0.5) AS tweet_extreme_count,
         count(*) FILTER (WHERE abs(t.compound) <= 0.5) AS tweet_neutral_count
  FROM links l JOIN scored t ON t.id = l.tweet_id
  GROUP BY 1, 2, 3)"""

TOP_ACCOUNTS_CTE = """top_accounts AS (
  SELECT c.conspiracy_id, c.rank, c.id, c.name, c.screen_name, tp.value AS conspiracy, c.tweet_count
  FROM (SELECT *, row_number() OVER (PARTITION BY conspiracy_id ORDER BY tweet_count DESC, id) AS rank
        FROM (SELECT CAST(l.conspiracy_id AS INTEGER) AS conspiracy_id, a.id, a.name, a.screen_name,
                     count(*) AS tweet_count
              FROM links l JOIN scored t ON t.id = l.tweet_id JOIN accounts a ON a.id = t.author_id
              WHERE abs(t.compound) > 0.5 GROUP BY 1, 2, 3, 4)) c
  JOIN topics tp ON tp.id = c.conspiracy_id
  WHERE c.rank <= 10)"""

TOP_HASHTAGS_CTE = """top_hashtags AS (
  SELECT c.conspiracy_id, c.rank, c.id, c.value, tp.value AS conspiracy, c.usage_count
  FROM (SELECT *, row_number() OVER (PARTITION BY conspiracy_id ORDER BY usage_count DESC, id) AS rank
        FROM (SELECT CAST(l.conspiracy_id AS INTEGER) AS conspiracy_id, h.id, h.value, count(*) AS usage_count
              FROM links l JOIN scored t ON t.id = l.tweet_id
              JOIN tweet_hashtags th ON th.tweet_id = l.tweet_id JOIN hashtags h ON h.id = th.hashtag_id
              WHERE abs(t.compound) > 0.5 GROUP BY 1, 2, 3)) c
  JOIN topics tp ON tp.id = c.conspiracy_id
  WHERE c.rank <= 10)"""

TIMELINE_CTE = """timeline AS (
  SELECT w.conspiracy_id, tp.value, w.year, w.week,
         CAST(make_date(w.year, 1, 1) + to_days(7 * w.week) AS DATE) AS date, w.tweet_count
  FROM weekly w JOIN topics tp ON tp.id = w.conspiracy_id)"""

# Everything the per-topic reports build on, over real scores.
ANALYSIS_CTES = ",\n".join(
    [TOPICS_CTE, SELECTED_CTE, sentiment_ctes("selected"), SCORED_CTE, LINKS_CTE, WEEKLY_CTE]
)


def over_analysis(body: str, ctes: str = ANALYSIS_CTES) -> str:
    return f"WITH {ctes}\n{body}"


WEEKLY_STATS_BODY = """SELECT week, year, conspiracy_id, tweet_count, tweet_extreme_count, tweet_neutral_count,
  CASE WHEN tweet_neutral_count = 0 THEN NULL
       ELSE CAST(tweet_extreme_count AS DOUBLE) / tweet_neutral_count END AS tweet_ratio
FROM weekly"""

LOAD_CORPUS = " UNION ALL ".join(
    f"SELECT {lit(t)} AS table_name, count(*) AS row_count FROM {t}"
    for t in ("tweets", "accounts", "hashtags", "tweet_hashtags", "lexicon")
)

SELECT_BY_HASHTAG = f"WITH {SELECTED_CTE} SELECT id, content FROM selected"

CLEAN_TEXT = f"SELECT id, {clean('content')} AS cleaned FROM tweets"

SCORE_SENTIMENT = f"WITH {sentiment_ctes('tweets')} SELECT * FROM sentiment"

CLASSIFY_HASHTAGS = (
    f"SELECT id AS hashtag_id, CAST({TOPIC_CASE} AS INTEGER) AS conspiracy_id FROM hashtags "
    f"WHERE {TOPIC_CASE} IS NOT NULL"
)

SENTIMENT_SCORING_JOB = over_analysis("SELECT * FROM scored")
TOPIC_TAGGING_JOB = over_analysis("SELECT tweet_id, CAST(conspiracy_id AS INTEGER) AS conspiracy_id FROM links")
WEEKLY_STATS_JOB = over_analysis(WEEKLY_STATS_BODY)
TOPIC_TIMELINE_JOB = over_analysis("SELECT * FROM timeline", ANALYSIS_CTES + ",\n" + TIMELINE_CTE)
TOP_ACCOUNTS_JOB = over_analysis("SELECT * FROM top_accounts", ANALYSIS_CTES + ",\n" + TOP_ACCOUNTS_CTE)
TOP_HASHTAGS_JOB = over_analysis("SELECT * FROM top_hashtags", ANALYSIS_CTES + ",\n" + TOP_HASHTAGS_CTE)

FULL_ANALYSIS_JOB = over_analysis(
    """SELECT 'tweets' AS output_name, count(*) AS row_count FROM scored
UNION ALL SELECT 'conspiracies', count(*) FROM topics
UNION ALL SELECT 'tweet_conspiracies', count(*) FROM links
UNION ALL SELECT 'conspiracies_in_weeks', count(*) FROM weekly
UNION ALL SELECT 'topic_timeline', count(*) FROM timeline
UNION ALL SELECT 'top_accounts', count(*) FROM top_accounts
UNION ALL SELECT 'top_hashtags', count(*) FROM top_hashtags""",
    ",\n".join([ANALYSIS_CTES, TIMELINE_CTE, TOP_ACCOUNTS_CTE, TOP_HASHTAGS_CTE]),
)

EXTREME_TWEETS_EXPORT = over_analysis(
    f"""SELECT CAST(l.conspiracy_id AS INTEGER) AS conspiracy_id, t.id, t.author_id, t.happened_at, t.content,
       {clean('t.content')} AS cleaned, t.compound
FROM links l JOIN scored t ON t.id = l.tweet_id WHERE abs(t.compound) > 0.5"""
)

LEXICON_VALIDATION = f"""SELECT token, problems FROM (
  SELECT token, list_filter([
    CASE WHEN token <> lower(token) THEN 'not_lower_case' END,
    CASE WHEN token = '' OR regexp_matches(token, {lit(WHITESPACE_PATTERN)}) THEN 'has_blank' END,
    CASE WHEN count(*) OVER (PARTITION BY token) > 1 THEN 'duplicate_token' END,
    CASE WHEN valence < -4 OR valence > 4 OR isnan(valence) THEN 'valence_out_of_range' END,
    CASE WHEN (CASE WHEN valence <> 0 THEN 1 ELSE 0 END) + (CASE WHEN boost <> 0 THEN 1 ELSE 0 END)
              + (CASE WHEN negates THEN 1 ELSE 0 END) > 1 THEN 'mixed_role' END], lambda x: x IS NOT NULL) AS problems
  FROM lexicon) WHERE len(problems) > 0"""

_STATUS = """status AS (
  SELECT th.tweet_id, th.hashtag_id,
         th.tweet_id NOT IN (SELECT id FROM tweets) AS missing_tweet,
         th.hashtag_id NOT IN (SELECT id FROM hashtags) AS missing_hashtag
  FROM tweet_hashtags th)"""

ORPHAN_LINKS = f"WITH {_STATUS} SELECT * FROM status WHERE missing_tweet OR missing_hashtag"

DISTINCT_TWEET_HASHTAGS = (
    "SELECT tweet_id, hashtag_id, count(*) AS link_rows FROM tweet_hashtags GROUP BY 1, 2"
)

CORPUS_VALIDATION = f"""WITH {_STATUS}
SELECT 'tweets' AS table_name, 'null_content' AS check_name, count(*) FILTER (WHERE content IS NULL) AS violations FROM tweets
UNION ALL SELECT 'tweets', 'empty_content',
  count(*) FILTER (WHERE trim(regexp_replace(content, {lit(WHITESPACE_PATTERN)}, ' ', 'g')) = '') FROM tweets
UNION ALL SELECT 'tweets', 'null_author', count(*) FILTER (WHERE author_id IS NULL) FROM tweets
UNION ALL SELECT 'tweets', 'unknown_author',
  count(*) FILTER (WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM accounts)) FROM tweets
UNION ALL SELECT 'tweets', 'null_time', count(*) FILTER (WHERE happened_at IS NULL) FROM tweets
UNION ALL SELECT 'hashtags', 'null_value', count(*) FILTER (WHERE value IS NULL) FROM hashtags
UNION ALL SELECT 'tweet_hashtags', 'repeated_link',
  (SELECT count(*) FROM tweet_hashtags) - (SELECT count(*) FROM (SELECT DISTINCT tweet_id, hashtag_id FROM tweet_hashtags))
UNION ALL SELECT 'tweet_hashtags', 'unknown_tweet', count(*) FILTER (WHERE missing_tweet) FROM status
UNION ALL SELECT 'tweet_hashtags', 'unknown_hashtag', count(*) FILTER (WHERE missing_hashtag) FROM status"""

HASHTAG_VARIANTS = f"""SELECT key_value, count(*) AS id_count, min(id) AS min_id,
       list_sort(array_agg(DISTINCT value)) AS spellings
FROM (SELECT id, value,
             lower(regexp_replace(value, {lit('^' + WHITESPACE_PATTERN + '|' + WHITESPACE_PATTERN + '$')}, '', 'g'))
               AS key_value
      FROM hashtags WHERE value IS NOT NULL)
GROUP BY key_value HAVING count(*) >= 2"""

_TERMS = "terms(list, term, conspiracy_id) AS (VALUES " + ", ".join(
    [f"('selection', {lit(t)}, NULL)" for t in SELECTION_TERMS]
    + [f"('classification', {lit(t)}, {topic})" for topic, ts in TOPIC_RULES for t in ts]
) + ")"

RULE_TERM_HITS = f"""WITH {_TERMS},
hits AS (SELECT tm.list, tm.term, h.id AS hashtag_id FROM terms tm JOIN hashtags h ON contains(lower(h.value), tm.term))
SELECT tm.list, tm.term, CAST(tm.conspiracy_id AS INTEGER) AS conspiracy_id,
  (SELECT count(*) FROM hits x WHERE x.list = tm.list AND x.term = tm.term) AS hashtag_count,
  (SELECT count(DISTINCT th.tweet_id) FROM hits x JOIN tweet_hashtags th ON th.hashtag_id = x.hashtag_id
   WHERE x.list = tm.list AND x.term = tm.term AND th.tweet_id IN (SELECT id FROM tweets)) AS tweet_count
FROM terms tm"""

UNSELECTED_CLASSIFIABLE_HASHTAGS = f"""WITH sel_tweets AS (
  SELECT DISTINCT th.tweet_id FROM tweet_hashtags th JOIN hashtags h ON h.id = th.hashtag_id
  WHERE {contains_any('h.value', SELECTION_TERMS)}),
cand AS (SELECT id AS hashtag_id, value, CAST({TOPIC_CASE} AS INTEGER) AS conspiracy_id FROM hashtags
         WHERE {TOPIC_CASE} IS NOT NULL AND NOT coalesce({contains_any('value', SELECTION_TERMS)}, false)),
carried AS (SELECT DISTINCT th.hashtag_id, th.tweet_id FROM tweet_hashtags th
            WHERE th.tweet_id IN (SELECT id FROM tweets))
SELECT c.hashtag_id, c.value, c.conspiracy_id,
  (SELECT count(*) FROM carried x WHERE x.hashtag_id = c.hashtag_id) AS tweet_count,
  (SELECT count(*) FROM carried x WHERE x.hashtag_id = c.hashtag_id
     AND x.tweet_id IN (SELECT tweet_id FROM sel_tweets)) AS selected_tweet_count
FROM cand c"""

HASHTAG_COOCCURRENCE = f"""WITH {SELECTED_CTE},
tags AS (SELECT DISTINCT th.tweet_id, th.hashtag_id FROM tweet_hashtags th
         WHERE th.tweet_id IN (SELECT id FROM selected) AND th.hashtag_id IN (SELECT id FROM hashtags))
SELECT a.hashtag_id AS hashtag_a, b.hashtag_id AS hashtag_b, count(*) AS tweet_count
FROM tags a JOIN tags b ON a.tweet_id = b.tweet_id AND a.hashtag_id < b.hashtag_id
GROUP BY 1, 2 HAVING count(*) >= 5"""

_USES = """uses AS (
  SELECT th.hashtag_id, CAST(year(t.happened_at) AS INTEGER) AS year, CAST(week(t.happened_at) AS INTEGER) AS week,
         t.compound
  FROM tweet_hashtags th JOIN scored t ON t.id = th.tweet_id
  WHERE th.tweet_id IN (SELECT id FROM selected) AND th.hashtag_id IN (SELECT id FROM hashtags))"""

HASHTAG_WEEKLY_USAGE = over_analysis(
    """SELECT hashtag_id, year, week, count(*) AS usage_count,
       count(*) FILTER (WHERE abs(compound) > 0.5) AS extreme_usage_count
FROM uses GROUP BY 1, 2, 3""",
    ANALYSIS_CTES + ",\n" + _USES,
)

TRENDING_HASHTAGS = over_analysis(
    """SELECT r.year, r.week, r.rank, r.hashtag_id, h.value, r.usage_count
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY year, week ORDER BY usage_count DESC, hashtag_id) AS INTEGER) AS rank
      FROM (SELECT hashtag_id, year, week, count(*) AS usage_count FROM uses
            WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY 1, 2, 3)) r
JOIN hashtags h ON h.id = r.hashtag_id WHERE r.rank <= 10""",
    ANALYSIS_CTES + ",\n" + _USES,
)

WEEKLY_SELECTION_VOLUME = over_analysis(
    """SELECT CAST(year(t.happened_at) AS INTEGER) AS year, CAST(week(t.happened_at) AS INTEGER) AS week,
       count(*) AS tweet_count, count(*) FILTER (WHERE t.id IN (SELECT id FROM selected)) AS selected_count,
       count(t.compound) AS scored_count, count(*) FILTER (WHERE abs(t.compound) > 0.5) AS extreme_count
FROM scored t GROUP BY 1, 2"""
)

# Linked tweets joined to their scores, used by the per-topic reports below.
_LT = "(SELECT l.tweet_id, CAST(l.conspiracy_id AS INTEGER) AS conspiracy_id, t.* FROM links l JOIN scored t ON t.id = l.tweet_id)"

TOPIC_SENTIMENT_SUMMARY = over_analysis(
    f"""SELECT conspiracy_id, count(*) AS tweet_count, avg(compound) AS mean_compound,
       count(*) FILTER (WHERE compound > 0.5) / count(*) AS extreme_positive_share,
       count(*) FILTER (WHERE compound < -0.5) / count(*) AS extreme_negative_share
FROM {_LT} GROUP BY 1"""
)

TOPIC_COOCCURRENCE = over_analysis(
    """SELECT CAST(a.conspiracy_id AS INTEGER) AS topic_a, CAST(b.conspiracy_id AS INTEGER) AS topic_b,
       count(*) AS tweet_count
FROM links a JOIN links b ON a.tweet_id = b.tweet_id AND a.conspiracy_id < b.conspiracy_id GROUP BY 1, 2"""
)

ACCOUNT_TOPIC_COUNTS = over_analysis(
    f"""SELECT author_id AS account_id, conspiracy_id, count(*) AS tweet_count,
       count(*) FILTER (WHERE abs(compound) > 0.5) AS extreme_count,
       count(*) FILTER (WHERE NOT abs(compound) > 0.5) AS neutral_count
FROM {_LT} WHERE author_id IN (SELECT id FROM accounts) GROUP BY 1, 2"""
)

TOPIC_HASHTAG_USAGE = over_analysis(
    f"""SELECT lt.conspiracy_id, th.hashtag_id, count(*) AS usage_count,
       count(*) FILTER (WHERE abs(lt.compound) > 0.5) AS extreme_usage_count
FROM {_LT} lt JOIN tweet_hashtags th ON th.tweet_id = lt.tweet_id
WHERE th.hashtag_id IN (SELECT id FROM hashtags) GROUP BY 1, 2"""
)

DAILY_TOPIC_COUNTS = over_analysis(
    f"""SELECT conspiracy_id, CAST(happened_at AS DATE) AS day, count(*) AS tweet_count,
       count(*) FILTER (WHERE abs(compound) > 0.5) AS extreme_count,
       count(*) FILTER (WHERE NOT abs(compound) > 0.5) AS neutral_count
FROM {_LT} GROUP BY 1, 2"""
)

WEEKLY_POLARITY_SPLIT = over_analysis(
    f"""SELECT conspiracy_id, CAST(year(happened_at) AS INTEGER) AS year, CAST(week(happened_at) AS INTEGER) AS week,
       count(*) FILTER (WHERE compound > 0.5) AS extreme_positive_count,
       count(*) FILTER (WHERE compound < -0.5) AS extreme_negative_count
FROM {_LT} GROUP BY 1, 2, 3"""
)

WEEKLY_MEAN_COMPOUND = over_analysis(
    f"""SELECT conspiracy_id, CAST(year(happened_at) AS INTEGER) AS year, CAST(week(happened_at) AS INTEGER) AS week,
       avg(compound) AS mean_compound, stddev_samp(compound) AS stddev_compound,
       min(compound) AS min_compound, max(compound) AS max_compound
FROM {_LT} GROUP BY 1, 2, 3"""
)

POLARITY_HISTOGRAM = over_analysis(
    f"""SELECT conspiracy_id,
       CAST(CASE WHEN compound >= 1 THEN 9 ELSE floor(CAST(compound AS DECIMAL(10,4)) * 10) END AS INTEGER) AS bin,
       count(*) AS tweet_count
FROM {_LT} GROUP BY 1, 2"""
)

HOURLY_ACTIVITY_PROFILE = over_analysis(
    f"""SELECT conspiracy_id, CAST(hour(happened_at) AS INTEGER) AS hour, count(*) AS tweet_count,
       count(*) FILTER (WHERE abs(compound) > 0.5) AS extreme_count
FROM {_LT} WHERE happened_at IS NOT NULL GROUP BY 1, 2"""
)

WEEKLY_CHANGE = over_analysis(
    """SELECT conspiracy_id, year, week, tweet_count, previous_count, tweet_count - previous_count AS change,
       CAST(tweet_count - previous_count AS DOUBLE) / previous_count AS change_ratio
FROM (SELECT *, lag(tweet_count) OVER (PARTITION BY conspiracy_id ORDER BY year, week) AS previous_count
      FROM weekly WHERE year IS NOT NULL AND week IS NOT NULL)"""
)

TOPIC_BURST_WEEKS = over_analysis(
    """SELECT w.conspiracy_id, w.year, w.week, w.tweet_count, m.median_count,
       w.tweet_count / m.median_count AS burst_factor
FROM weekly w JOIN (SELECT conspiracy_id, CAST(median(tweet_count) AS DOUBLE) AS median_count
                    FROM weekly WHERE year IS NOT NULL AND week IS NOT NULL GROUP BY 1) m
  ON m.conspiracy_id = w.conspiracy_id
WHERE w.year IS NOT NULL AND w.week IS NOT NULL AND w.tweet_count >= 3 * m.median_count"""
)

EXACT_DISTINCT_AUTHORS = over_analysis(
    f"""SELECT conspiracy_id, CAST(year(happened_at) AS INTEGER) AS year, CAST(week(happened_at) AS INTEGER) AS week,
       count(DISTINCT author_id) AS author_count
FROM {_LT} GROUP BY 1, 2, 3"""
)

TOPIC_NEWCOMERS = over_analysis(
    f"""SELECT conspiracy_id, CAST(year(first_at) AS INTEGER) AS year, CAST(week(first_at) AS INTEGER) AS week,
       count(*) AS new_author_count
FROM (SELECT conspiracy_id, author_id, min(happened_at) AS first_at FROM {_LT}
      WHERE author_id IS NOT NULL AND happened_at IS NOT NULL GROUP BY 1, 2)
GROUP BY 1, 2, 3"""
)

MULTI_TOPIC_ACCOUNTS = over_analysis(
    f"""SELECT author_id AS account_id, CAST(count(DISTINCT conspiracy_id) AS INTEGER) AS topic_count,
       list_sort(array_agg(DISTINCT conspiracy_id)) AS topics, count(DISTINCT tweet_id) AS tweet_count
FROM {_LT} WHERE author_id IN (SELECT id FROM accounts) GROUP BY 1 HAVING count(DISTINCT conspiracy_id) >= 3"""
)

TOPIC_CONCENTRATION = over_analysis(
    f"""SELECT e.conspiracy_id, e.extreme_total, coalesce(t.top10_extreme, 0) AS top10_extreme,
       coalesce(t.top10_extreme, 0) / e.extreme_total AS top10_share
FROM (SELECT conspiracy_id, count(*) AS extreme_total FROM {_LT}
      WHERE abs(compound) > 0.5 AND author_id IN (SELECT id FROM accounts) GROUP BY 1) e
LEFT JOIN (SELECT conspiracy_id, sum(tweet_count) AS top10_extreme FROM top_accounts GROUP BY 1) t
  ON t.conspiracy_id = e.conspiracy_id""",
    ANALYSIS_CTES + ",\n" + TOP_ACCOUNTS_CTE,
)

ACCOUNT_ACTIVITY = over_analysis(
    """SELECT a.id AS account_id, a.screen_name, a.followers_count,
       count(t.id) AS tweet_count, count(t.compound) AS scored_count,
       count(*) FILTER (WHERE abs(t.compound) > 0.5) AS extreme_count,
       min(t.happened_at) AS first_at, max(t.happened_at) AS last_at
FROM accounts a LEFT JOIN scored t ON t.author_id = a.id
GROUP BY a.id, a.screen_name, a.followers_count"""
)

TOPIC_REACH = over_analysis(
    f"""SELECT d.conspiracy_id, count(*) AS author_count, sum(coalesce(a.followers_count, 0)) AS follower_sum
FROM (SELECT DISTINCT conspiracy_id, author_id FROM {_LT} WHERE abs(compound) > 0.5) d
JOIN accounts a ON a.id = d.author_id GROUP BY 1"""
)

RETWEET_SHARE = over_analysis(
    f"""SELECT conspiracy_id, count(*) AS tweet_count,
       count(*) FILTER (WHERE coalesce(starts_with(content, 'RT @'), false)) AS retweet_count,
       count(*) FILTER (WHERE coalesce(starts_with(content, 'RT @'), false) AND abs(compound) > 0.5)
         AS retweet_extreme_count,
       count(*) FILTER (WHERE NOT coalesce(starts_with(content, 'RT @'), false) AND abs(compound) > 0.5)
         AS original_extreme_count
FROM {_LT} GROUP BY 1"""
)

TOP_RETWEETED_HANDLES = over_analysis(
    f"""SELECT conspiracy_id, CAST(rank AS INTEGER) AS rank, handle, retweet_count FROM (
  SELECT *, row_number() OVER (PARTITION BY conspiracy_id ORDER BY retweet_count DESC, handle) AS rank FROM (
    SELECT conspiracy_id, handle, count(*) AS retweet_count FROM (
      SELECT conspiracy_id, lower(regexp_extract(content, {lit(RETWEET_PATTERN)}, 1)) AS handle
      FROM {_LT} WHERE starts_with(content, 'RT @'))
    WHERE handle <> '' GROUP BY 1, 2)) WHERE rank <= 10"""
)

TOP_MENTIONS = over_analysis(
    f"""SELECT conspiracy_id, CAST(rank AS INTEGER) AS rank, handle, mention_count FROM (
  SELECT *, row_number() OVER (PARTITION BY conspiracy_id ORDER BY mention_count DESC, handle) AS rank FROM (
    SELECT conspiracy_id, handle, count(*) AS mention_count FROM (
      SELECT conspiracy_id, lower(unnest(regexp_extract_all(content, {lit(MENTION_PATTERN)}, 2))) AS handle
      FROM {_LT})
    GROUP BY 1, 2)) WHERE rank <= 10"""
)

TOP_TOKENS_PER_TOPIC = over_analysis(
    f"""SELECT conspiracy_id, CAST(rank AS INTEGER) AS rank, token, occurrences, tweet_count FROM (
  SELECT *, row_number() OVER (PARTITION BY conspiracy_id ORDER BY occurrences DESC, token) AS rank FROM (
    SELECT conspiracy_id, token, count(*) AS occurrences, count(DISTINCT tweet_id) AS tweet_count FROM (
      SELECT conspiracy_id, tweet_id, lower(unnest({token_list(clean('content'))})) AS token
      FROM {_LT} WHERE abs(compound) > 0.5)
    WHERE token IN (SELECT token FROM lexicon WHERE valence <> 0) GROUP BY 1, 2)) WHERE rank <= 20"""
)

_PAIRS = f"""pa AS (SELECT DISTINCT conspiracy_id, author_id FROM {_LT} WHERE author_id IN (SELECT id FROM accounts)),
sizes AS (SELECT conspiracy_id, count(*) AS n FROM pa GROUP BY 1)"""

TOPIC_AUTHOR_OVERLAP = over_analysis(
    """SELECT s.topic_a, s.topic_b, s.author_count,
       s.author_count / (na.n + nb.n - s.author_count) AS jaccard
FROM (SELECT a.conspiracy_id AS topic_a, b.conspiracy_id AS topic_b, count(*) AS author_count
      FROM pa a JOIN pa b ON a.author_id = b.author_id AND a.conspiracy_id < b.conspiracy_id GROUP BY 1, 2) s
JOIN sizes na ON na.conspiracy_id = s.topic_a JOIN sizes nb ON nb.conspiracy_id = s.topic_b""",
    ANALYSIS_CTES + ",\n" + _PAIRS,
)

UNKNOWN_AUTHOR_TWEETS = over_analysis(
    f"""SELECT conspiracy_id,
       count(*) FILTER (WHERE author_id IS NULL) AS null_author_count,
       count(*) FILTER (WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM accounts))
         AS unknown_author_count,
       count(*) FILTER (WHERE (author_id IS NULL OR author_id NOT IN (SELECT id FROM accounts))
                        AND abs(compound) > 0.5) AS extreme_lost_count
FROM {_LT} GROUP BY 1"""
)

COPY_PASTE_CLUSTERS = f"""WITH {SELECTED_CTE}
SELECT norm_text, count(*) AS tweet_count, count(DISTINCT author_id) AS author_count,
       min(happened_at) AS first_at, max(happened_at) AS last_at
FROM (SELECT author_id, happened_at,
             trim(regexp_replace(lower({clean("regexp_replace(content, '^RT @[A-Za-z0-9_]+:', '')")}),
                                 {lit(WHITESPACE_PATTERN)}, ' ', 'g')) AS norm_text
      FROM selected)
WHERE norm_text IS NOT NULL AND norm_text <> ''
GROUP BY norm_text HAVING count(*) >= 3 AND count(DISTINCT author_id) >= 2"""

# Reference SQL by job name.
# Account pairs whose sets of known hashtags on selected tweets (at least
# five each) have a Jaccard similarity of at least 0.8, by all pairs.
SIMILAR_ACCOUNTS = f"""WITH {SELECTED_CTE},
uses AS (SELECT DISTINCT t.author_id AS a, th.hashtag_id AS h
         FROM tweets t JOIN selected s ON t.id = s.id
         JOIN tweet_hashtags th ON th.tweet_id = t.id
         WHERE th.hashtag_id IN (SELECT id FROM hashtags) AND t.author_id IN (SELECT id FROM accounts)),
sizes AS (SELECT a, count(*) AS n FROM uses GROUP BY a HAVING count(*) >= 5),
u AS (SELECT uses.* FROM uses JOIN sizes USING (a)),
inter AS (SELECT x.a AS a1, y.a AS a2, count(*) AS i FROM u x JOIN u y ON x.h = y.h AND x.a < y.a GROUP BY 1, 2)
SELECT CAST(a1 AS BIGINT) AS account_a, CAST(a2 AS BIGINT) AS account_b,
       CAST(i AS DOUBLE) / (s1.n + s2.n - i) AS similarity
FROM inter JOIN sizes s1 ON s1.a = a1 JOIN sizes s2 ON s2.a = a2
WHERE CAST(i AS DOUBLE) / (s1.n + s2.n - i) >= 0.8"""

# Connected components of the co-use graph: every node reachable from a
# node, by a recursive walk; the component id is the smallest of them.
HASHTAG_COMMUNITIES = f"""WITH RECURSIVE cooc AS ({HASHTAG_COOCCURRENCE}),
arcs AS (SELECT hashtag_a AS src, hashtag_b AS dst FROM cooc
         UNION SELECT hashtag_b, hashtag_a FROM cooc),
reach(node, other) AS (
  SELECT DISTINCT src, src FROM arcs
  UNION
  SELECT r.node, a.dst FROM reach r JOIN arcs a ON a.src = r.other),
comp AS (SELECT node, min(other) AS community_id FROM reach GROUP BY node)
SELECT CAST(node AS BIGINT) AS hashtag_id, CAST(community_id AS BIGINT) AS community_id,
       CAST(count(*) OVER (PARTITION BY community_id) AS BIGINT) AS community_size
FROM comp"""

TOPIC_SENTIMENT_DRIFT = f"""WITH means AS ({WEEKLY_MEAN_COMPOUND}),
series AS (
  SELECT conspiracy_id, year, week, mean_compound,
         lag(mean_compound) OVER (PARTITION BY conspiracy_id ORDER BY year, week) AS previous_mean,
         stddev_samp(mean_compound) OVER (PARTITION BY conspiracy_id) AS series_stddev
  FROM means WHERE year IS NOT NULL AND week IS NOT NULL)
SELECT *, mean_compound - previous_mean AS change FROM series
WHERE abs(mean_compound - previous_mean) > 2 * series_stddev"""

ACCOUNT_BURSTINESS = f"""WITH {SELECTED_CTE},
gaps AS (
  SELECT author_id, epoch_us(happened_at) / 1e6
         - lag(epoch_us(happened_at)) OVER (PARTITION BY author_id ORDER BY happened_at) / 1e6 AS gap
  FROM selected WHERE happened_at IS NOT NULL AND author_id IN (SELECT id FROM accounts)),
sums AS (
  SELECT author_id AS account_id, count(*) AS tweet_count, avg(gap) AS mean_gap, stddev_pop(gap) AS stddev_gap
  FROM gaps GROUP BY 1 HAVING count(*) >= 10)
SELECT *, CASE WHEN mean_gap = 0 THEN 1 ELSE (stddev_gap - mean_gap) / (stddev_gap + mean_gap) END AS burstiness
FROM sums WHERE mean_gap = 0 OR stddev_gap > mean_gap"""

# Tweets after later deliveries are merged in, each with its number of hashtag links.
MERGED_POSTS = """WITH latest AS (
  SELECT * FROM new_posts WHERE post_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY seq DESC) = 1),
uses AS (SELECT tweet_id, count(*) AS n FROM tweet_hashtags GROUP BY 1)
SELECT id, content, author_id, happened_at, coalesce(n, 0) AS link_count
FROM tweets LEFT JOIN uses ON tweet_id = id WHERE id NOT IN (SELECT post_id FROM latest)
UNION ALL
SELECT post_id, content, author_id, happened_at, coalesce(len(list_distinct(hashtags)), 0)
FROM latest WHERE NOT coalesce(removed, false)"""

JOB_SQL: dict[str, str] = {
    "load_corpus": LOAD_CORPUS,
    "select_by_hashtag": SELECT_BY_HASHTAG,
    "clean_text": CLEAN_TEXT,
    "score_sentiment": SCORE_SENTIMENT,
    "classify_hashtags": CLASSIFY_HASHTAGS,
    "sentiment_scoring_job": SENTIMENT_SCORING_JOB,
    "topic_tagging_job": TOPIC_TAGGING_JOB,
    "weekly_stats_job": WEEKLY_STATS_JOB,
    "topic_timeline_job": TOPIC_TIMELINE_JOB,
    "top_accounts_job": TOP_ACCOUNTS_JOB,
    "top_hashtags_job": TOP_HASHTAGS_JOB,
    "full_analysis_job": FULL_ANALYSIS_JOB,
    "extreme_tweets_export": EXTREME_TWEETS_EXPORT,
    "lexicon_validation": LEXICON_VALIDATION,
    "corpus_validation": CORPUS_VALIDATION,
    "orphan_links": ORPHAN_LINKS,
    "distinct_tweet_hashtags": DISTINCT_TWEET_HASHTAGS,
    "hashtag_variants": HASHTAG_VARIANTS,
    "rule_term_hits": RULE_TERM_HITS,
    "unselected_classifiable_hashtags": UNSELECTED_CLASSIFIABLE_HASHTAGS,
    "hashtag_cooccurrence": HASHTAG_COOCCURRENCE,
    "hashtag_weekly_usage": HASHTAG_WEEKLY_USAGE,
    "trending_hashtags": TRENDING_HASHTAGS,
    "weekly_selection_volume": WEEKLY_SELECTION_VOLUME,
    "topic_sentiment_summary": TOPIC_SENTIMENT_SUMMARY,
    "topic_cooccurrence": TOPIC_COOCCURRENCE,
    "account_topic_counts": ACCOUNT_TOPIC_COUNTS,
    "topic_hashtag_usage": TOPIC_HASHTAG_USAGE,
    "daily_topic_counts": DAILY_TOPIC_COUNTS,
    "weekly_polarity_split": WEEKLY_POLARITY_SPLIT,
    "weekly_mean_compound": WEEKLY_MEAN_COMPOUND,
    "topic_sentiment_drift": TOPIC_SENTIMENT_DRIFT,
    "account_burstiness": ACCOUNT_BURSTINESS,
    "polarity_histogram": POLARITY_HISTOGRAM,
    "hourly_activity_profile": HOURLY_ACTIVITY_PROFILE,
    "weekly_change": WEEKLY_CHANGE,
    "topic_burst_weeks": TOPIC_BURST_WEEKS,
    "exact_distinct_authors": EXACT_DISTINCT_AUTHORS,
    "topic_newcomers": TOPIC_NEWCOMERS,
    "multi_topic_accounts": MULTI_TOPIC_ACCOUNTS,
    "topic_concentration": TOPIC_CONCENTRATION,
    "account_activity": ACCOUNT_ACTIVITY,
    "topic_reach": TOPIC_REACH,
    "retweet_share": RETWEET_SHARE,
    "top_retweeted_handles": TOP_RETWEETED_HANDLES,
    "top_mentions": TOP_MENTIONS,
    "top_tokens_per_topic": TOP_TOKENS_PER_TOPIC,
    "topic_author_overlap": TOPIC_AUTHOR_OVERLAP,
    "unknown_author_tweets": UNKNOWN_AUTHOR_TWEETS,
    "copy_paste_clusters": COPY_PASTE_CLUSTERS,
    "similar_accounts": SIMILAR_ACCOUNTS,
    "hashtag_communities": HASHTAG_COMMUNITIES,
}
