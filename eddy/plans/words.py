"""Word-count jobs over the received text lines.

Three feeds of ``raw_lines`` carry words: ``docs`` (prose, words separated by single
spaces), ``tags`` (comma-separated words) and ``requests`` (a few space-separated words).
All jobs split with the legacy rules of ``eddy.functions.text.java_split`` and keep tokens
exactly as they are: no trimming, no case folding, the empty token counts.

Counting is always ``groupBy`` with Spark's partial aggregation, so a dominant word
(``the``) is combined inside each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eddy.functions.text import COMMA, SPACE, utf16_length
from eddy.operators.aggregates import count_by_key, top_k
from eddy.operators.joins import exclude_keys, only_keys
from eddy.operators.rendered_text import write_rendered
from eddy.operators.running import global_rank, running_aggregate
from eddy.operators.sinks import write_table
from eddy.operators.tokens import tokenize
from eddy.operators.windows import gapped_windowed, windowed
from eddy.session import work_dir
from eddy.plans.sqltext import COMMA_SQL, SPACE_SQL, split_sql, tokens_sql
from eddy.sources.tables import read_table, spread

LINE_COLUMNS = ("line_id", "batch_no", "arrived_at", "line")


def feed_lines(spark: SparkSession, tables_dir: str, feed: str, columns=LINE_COLUMNS, spread_small: bool = True) -> DataFrame:
    """Rows of one feed of ``raw_lines``; the feed filter is pushed into the Parquet scan.

    With ``spread_small``, an input of fewer partitions than cores is spread over the cores
    before the CPU-heavy tokenizing.
    """
    lines = read_table(spark, tables_dir, "raw_lines").where(F.col("feed") == feed).select(*columns)
    return spread(lines) if spread_small else lines


def word_counts(lines: DataFrame, sep: str, keys=(), word: str = "word", name: str = "count") -> DataFrame:
    """Occurrences of each token of ``line`` (per ``keys`` if given)."""
    tokens = tokenize(lines, "line", sep, keep=keys, token=word, position=None)
    return count_by_key(tokens, [*keys, word], name)


def batch_word_count(spark: SparkSession, tables_dir: str, out_path: str | None = None) -> DataFrame:
    """Occurrences of every comma-separated tag word, stored as a table.

    Reads with the declared schema, counts, writes the counts to ``out_path`` (a fresh
    folder below the checkpoint folder by default) and returns the stored table.
    """
    counts = word_counts(feed_lines(spark, tables_dir, "tags", ("line",)), COMMA)
    return write_table(counts, out_path or work_dir(spark, "batch_word_count"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per space-separated token of every prose line, with its 0-based position."""
    lines = feed_lines(spark, tables_dir, "docs", ("line_id", "line"))
    return tokenize(lines, "line", SPACE, keep=["line_id"], token="token", position="position")


def filtered_word_count(spark: SparkSession, tables_dir: str, match: str = "the") -> DataFrame:
    """Space-separated word counts over the prose lines containing ``match`` (case-sensitive)."""
    lines = feed_lines(spark, tables_dir, "docs", ("line",)).where(F.col("line").contains(match))
    return word_counts(lines, SPACE)


def word_length_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tag word with its length in UTF-16 code units."""
    tokens = tokenize(feed_lines(spark, tables_dir, "tags", ("line",)), "line", COMMA, token="word", position=None)
    return tokens.distinct().select("word", utf16_length("word").alias("length"))


def partition_render(spark: SparkSession, tables_dir: str, out_path: str | None = None, partitions: int | None = None) -> DataFrame:
    """Each partition of tag words rendered by a sink as one ``{a,b,c}`` file; the written files.

    ``partitions`` re-spreads the words evenly first; by default the scan's partitions
    are used as they are.
    """
    words = tokenize(feed_lines(spark, tables_dir, "tags", ("line",), spread_small=False), "line", COMMA, token="word", position=None)
    if partitions:
        words = words.repartition(partitions)
    return write_rendered(words, "word", out_path or work_dir(spark, "partition_render"))


def per_batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag word counts per arrival batch; counts reset every batch."""
    lines = feed_lines(spark, tables_dir, "tags", ("batch_no", "line"))
    return word_counts(lines, COMMA, keys=["batch_no"])


def blocked_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Comma-separated tag tokens with their batch number."""
    lines = feed_lines(spark, tables_dir, "tags", ("batch_no", "line"))
    return tokenize(lines, "line", COMMA, keep=["batch_no"], token="word", position=None)


def blacklist_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, counts of tag words that are not blocked (the stored-table form)."""
    blocked = read_table(spark, tables_dir, "blocked_words")
    kept = exclude_keys(blocked_tokens(spark, tables_dir), blocked, "word", "word")
    return count_by_key(kept, ["batch_no", "word"])


def rejected_word_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocked tag-word occurrences per batch, with the running total over batches."""
    blocked = read_table(spark, tables_dir, "blocked_words")
    rejected = only_keys(blocked_tokens(spark, tables_dir), blocked, "word", "word")
    per_batch = count_by_key(rejected, ["batch_no"], "rejected")
    return running_aggregate(
        per_batch,
        {"running_rejected": F.col("rejected")},
        [],
        ["batch_no"],
        F.col("batch_no").bitwiseAND(F.lit(~0xFFF)),
    ).select("batch_no", "rejected", "running_rejected")


def running_totals_changed_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch, the cumulative total of every prose word that occurs in that batch."""
    per_batch = word_counts(feed_lines(spark, tables_dir, "docs", ("batch_no", "line")), SPACE, keys=["batch_no"])
    # One row per word and batch: a word's rows are at most the number of batches.
    upto = Window.partitionBy("word").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_batch.select("batch_no", "word", F.sum("count").over(upto).cast("bigint").alias("total"))


def running_count_per_token(
    spark: SparkSession, tables_dir: str, block_seconds: int = 60
) -> DataFrame:
    """For every prose word occurrence in arrival order, how often the word was seen so far.

    Arrival order is ``arrived_at``, ``line_id``, token position.  Each word's occurrences
    are cut into arrival blocks of ``block_seconds`` so a dominant word is numbered by many
    tasks (see ``running_aggregate``).
    """
    lines = feed_lines(spark, tables_dir, "docs", ("line_id", "arrived_at", "line"))
    tokens = tokenize(lines, "line", SPACE, keep=["line_id", "arrived_at"], token="word", position="position")
    block = F.unix_seconds("arrived_at") - F.pmod(F.unix_seconds("arrived_at"), F.lit(block_seconds))
    counted = running_aggregate(
        tokens, {"count": F.lit(1)}, ["word"], ["arrived_at", "line_id", "position"], block, how="count"
    )
    return counted.select("line_id", "position", "word", "count")


def running_snapshot_all_keys(spark: SparkSession, tables_dir: str, every: str = "1 hour") -> DataFrame:
    """At the end of every interval (an hour), the cumulative total of every tag word seen so far.

    Intervals without rows repeat the earlier totals.  The output has one row per word and
    hour from the word's first hour on, which is the size of the answer itself.
    """
    lines = feed_lines(spark, tables_dir, "tags", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", COMMA, keep=["arrived_at"], token="word", position=None)
    # The grid runs to the last interval holding any row of the feed, null lines included.
    last_end = lines.select(F.window("arrived_at", every)["end"].alias("end")).agg(F.max("end")).scalar()
    return totals_at_ends(words_per_interval(tokens, every), last_end, every)


def words_per_interval(tokens: DataFrame, every: str) -> DataFrame:
    """``word``, ``snapshot_end`` and ``n``: occurrences in every interval of arrival."""
    counts = windowed(tokens, "arrived_at", every, ["word"], {"n": F.count(F.lit(1))})
    return counts.select("word", F.col("window_end").alias("snapshot_end"), "n")


def totals_at_ends(counts: DataFrame, last_end: Column, every: str) -> DataFrame:
    """The total of every word at every interval's end up to ``last_end``, from its counts per interval."""
    firsts = counts.groupBy("word").agg(F.min("snapshot_end").alias("first_end"))
    grid = firsts.where(F.col("first_end") <= last_end).select(
        "word",
        F.explode(F.sequence("first_end", last_end, F.expr(f"INTERVAL {every}"))).alias("snapshot_end"),
    )
    filled = grid.join(counts, ["word", "snapshot_end"], "left")
    upto = Window.partitionBy("word").orderBy("snapshot_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "snapshot_end", "word", F.sum(F.coalesce("n", F.lit(0))).over(upto).cast("bigint").alias("total")
    )


def approx_distinct_words_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct prose words per arrival hour (HyperLogLog++, ``rsd`` relative error)."""
    lines = feed_lines(spark, tables_dir, "docs", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", SPACE, keep=["arrived_at"], token="word", position=None)
    return tokens.groupBy(F.date_trunc("hour", "arrived_at").alias("hour")).agg(
        F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words")
    )


def approx_top_words_per_day(
    spark: SparkSession, tables_dir: str, share: float = 0.0075
) -> DataFrame:
    """Frequent prose words per arrival day: every word with at least ``share`` of the day's
    tokens, with its count.

    Counts come from a partially aggregated ``groupBy(day, word)`` and are exact, so the
    reported words are exactly those above the share; the share sits between the 0.5 %
    that must never be reported and the 1 % that always must.
    """
    lines = feed_lines(spark, tables_dir, "docs", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", SPACE, keep=["arrived_at"], token="word", position=None)
    per_word = tokens.groupBy(F.to_date("arrived_at").alias("day"), "word").agg(F.count(F.lit(1)).alias("n"))
    # One row per day: joined back instead of a window over the day, which would send every
    # word of a day through one task.
    day_totals = per_word.groupBy("day").agg(F.sum("n").alias("_day_total"))
    return (
        per_word.join(day_totals, "day")
        .where(F.col("n") >= F.col("_day_total") * F.lit(share))
        .select("day", "word", F.col("n").cast("double").alias("est_count"))
    )


def word_total_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request answered with the summed prose-word totals of its words."""
    return request_word_totals(spark, tables_dir, word_counts(feed_lines(spark, tables_dir, "docs", ("line",)), SPACE, name="total"))


def request_word_totals(spark: SparkSession, tables_dir: str, totals: DataFrame) -> DataFrame:
    """Each request answered with the sum of what ``totals`` (columns ``word`` and ``total``) has for its words.

    Unknown words add nothing; a request whose words all miss, or a null request, gets 0.
    """
    requests = feed_lines(spark, tables_dir, "requests", ("line_id", "line")).withColumnRenamed("line_id", "request_id")
    words = tokenize(requests, "line", SPACE, keep=["request_id"], token="word", position=None)
    found = words.join(totals, "word").groupBy("request_id").agg(F.sum("total").alias("_sum"))
    return requests.select("request_id").join(found, "request_id", "left").select(
        "request_id", F.coalesce("_sum", F.lit(0)).cast("bigint").alias("total")
    )


def request_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request line answered with its text followed by ``!``; the id is kept."""
    requests = feed_lines(spark, tables_dir, "requests", ("line_id", "line"))
    return requests.select(F.col("line_id").alias("request_id"), F.concat("line", F.lit("!")).alias("result"))


def gapped_window_top_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` tag words per three-second window taken every five seconds of arrival."""
    lines = feed_lines(spark, tables_dir, "tags", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", COMMA, keep=["arrived_at"], token="word", position=None)
    counts = gapped_windowed(tokens, "arrived_at", 3, 5, ["word"], {"count": F.count(F.lit(1))})
    ranked = top_k(counts, ["window_start", "window_end"], "count", k, tie=["word"])
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def trending_tag_words(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Every five minutes, the ``k`` tag words whose use rose most in the past hour against the
    hour before.

    Words are first counted per five minutes; only these counts are spread over the marks that
    they belong to.  Equal rises go to the word used more, then to the first in byte order.
    """
    lines = feed_lines(spark, tables_dir, "tags", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", COMMA, keep=["arrived_at"], token="word", position=None)
    return rising_words(windowed(tokens, "arrived_at", "5 minutes", ["word"], {"n": F.count(F.lit(1))}), k)


def rising_words(counts: DataFrame, k: int, wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """The ranking of ``trending_tag_words`` from the counts ``n`` of every word in five minutes.

    With ``wanted``, a condition on the mark, counts are spread over the marks that meet it only.
    """
    marks = F.expr("sequence(window_end, window_end + INTERVAL 115 MINUTES, INTERVAL 5 MINUTES)")
    marks = F.filter(marks, wanted) if wanted else marks
    in_past_hour = F.expr("window_end > mark - INTERVAL 1 HOUR")
    used = counts.withColumn("mark", F.explode(marks)).groupBy("mark", "word").agg(
        F.sum(F.when(in_past_hour, F.col("n")).otherwise(0)).alias("recent"),
        F.sum(F.when(in_past_hour, 0).otherwise(F.col("n"))).alias("before"),
    )
    rising = used.withColumn("rise", F.col("recent") - F.col("before")).where("rise > 0")
    order = Window.partitionBy("mark").orderBy(F.desc("rise"), F.desc("recent"), "word")
    ranked = rising.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("mark", "rank", "word", "recent", "before", "rise")


def sliding_word_counts_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitespace-separated prose word counts in 2 s windows sliding every second (stored-table form)."""
    from eddy.functions.text import WHITESPACE

    lines = feed_lines(spark, tables_dir, "docs", ("arrived_at", "line"))
    tokens = tokenize(lines, "line", WHITESPACE, keep=["arrived_at"], token="word", position=None)
    return windowed(tokens, "arrived_at", "2 seconds", ["word"], {"count": F.count(F.lit(1))}, slide="1 second").select(
        "window_start", "window_end", "word", "count"
    )


def word_report(counts: DataFrame) -> DataFrame:
    """Final word report: total per word and the word's rank in byte order."""
    return global_rank(counts, ["word"], "rank").select("word", "count", "rank")


# Reference SQL (DuckDB dialect) stating what the jobs above return -------------------

WORD_COUNT_BY_TAG_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"""

PROSE_TOKENS_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL)}
SELECT line_id, position::INTEGER AS position, word AS token FROM tokens"""

FILTERED_WORD_COUNT_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL, where="contains(line, 'the')")}
SELECT word, count(*)::BIGINT AS count FROM tokens GROUP BY word"""

TAG_WORD_LENGTH_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}
SELECT word, (length(word) + length(regexp_replace(word, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))::INTEGER AS length
FROM (SELECT DISTINCT word FROM tokens)"""

TAG_COUNTS_PER_BATCH_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}
SELECT batch_no, word, count(*)::BIGINT AS count FROM tokens GROUP BY batch_no, word"""

UNBLOCKED_COUNTS_PER_BATCH_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}
SELECT batch_no, word, count(*)::BIGINT AS count FROM tokens
WHERE NOT EXISTS (SELECT 1 FROM blocked_words b WHERE b.word = tokens.word)
GROUP BY batch_no, word"""

REJECTED_PER_BATCH_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}, per_batch AS (
    SELECT batch_no, count(*)::BIGINT AS rejected FROM tokens
    WHERE EXISTS (SELECT 1 FROM blocked_words b WHERE b.word = tokens.word) GROUP BY batch_no
)
SELECT batch_no, rejected, (sum(rejected) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS running_rejected
FROM per_batch"""

CHANGED_WORD_TOTALS_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL)}, per_batch AS (
    SELECT batch_no, word, count(*) AS n FROM tokens GROUP BY batch_no, word
)
SELECT batch_no, word, (sum(n) OVER (PARTITION BY word ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total
FROM per_batch"""

WORD_OCCURRENCE_COUNT_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL)}
SELECT line_id, position::INTEGER AS position, word,
       (row_number() OVER (PARTITION BY word ORDER BY arrived_at, line_id, position))::BIGINT AS count
FROM tokens"""

HOURLY_WORD_SNAPSHOT_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}, hourly AS (
    SELECT word, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS snapshot_end, count(*) AS n FROM tokens GROUP BY ALL
), bounds AS (
    SELECT max(date_trunc('hour', arrived_at)) + INTERVAL 1 HOUR AS last_end FROM raw_lines WHERE feed = 'tags'
), grid AS (
    SELECT f.word, unnest(generate_series(f.first_end, b.last_end, INTERVAL 1 HOUR)) AS snapshot_end
    FROM (SELECT word, min(snapshot_end) AS first_end FROM hourly GROUP BY word) f, bounds b
)
SELECT g.snapshot_end, g.word,
       (sum(coalesce(h.n, 0)) OVER (PARTITION BY g.word ORDER BY g.snapshot_end ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS total
FROM grid g LEFT JOIN hourly h ON h.word = g.word AND h.snapshot_end = g.snapshot_end"""

REQUEST_WORD_TOTALS_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL)}, totals AS (
    SELECT word, count(*) AS total FROM tokens GROUP BY word
), requests AS (
    SELECT line_id AS request_id, line FROM raw_lines WHERE feed = 'requests'
), request_words AS (
    SELECT request_id, unnest({split_sql('line', SPACE_SQL)}) AS word FROM requests WHERE line IS NOT NULL
)
SELECT r.request_id, coalesce((SELECT sum(t.total) FROM request_words w JOIN totals t ON t.word = w.word
                               WHERE w.request_id = r.request_id), 0)::BIGINT AS total
FROM requests r"""

REQUEST_EXCLAIMED_SQL = """SELECT line_id AS request_id, line || '!' AS result FROM raw_lines WHERE feed = 'requests'"""

TRENDING_TAG_WORDS_SQL = f"""WITH {tokens_sql('tags', COMMA_SQL)}, marks AS (
    SELECT DISTINCT to_timestamp((epoch_us(arrived_at) // 300000000 + i) * 300) AS mark FROM tokens, range(1, 13) r(i)
), used AS (
    SELECT mark, word, count(*) FILTER (arrived_at >= mark - INTERVAL 1 HOUR) AS recent,
           count(*) FILTER (arrived_at < mark - INTERVAL 1 HOUR) AS before
    FROM marks JOIN tokens ON arrived_at < mark AND arrived_at >= mark - INTERVAL 2 HOUR GROUP BY mark, word
)
SELECT mark, (row_number() OVER (PARTITION BY mark ORDER BY recent - before DESC, recent DESC, word))::INTEGER AS rank,
       word, recent, before, recent - before AS rise
FROM used WHERE recent > before QUALIFY rank <= 10"""

WORD_TOTALS_RANKED_SQL = f"""WITH {tokens_sql('docs', SPACE_SQL)}
SELECT word, count(*)::BIGINT AS count, (row_number() OVER (ORDER BY word))::BIGINT AS rank FROM tokens GROUP BY word"""

SLIDING_WORD_COUNTS_SQL = rf"""WITH lines AS (
    SELECT arrived_at, line FROM raw_lines WHERE feed = 'docs' AND line IS NOT NULL
), split_lines AS (
    SELECT arrived_at, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = '' THEN []::VARCHAR[]
        ELSE list_slice(string_split_regex(line, '[ \t\n\x0B\f\r]'), 1,
             len(string_split_regex(line, '[ \t\n\x0B\f\r]')) - (length(line) - length(rtrim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))))) END AS pieces
    FROM lines
), tokens AS (
    SELECT epoch_us(arrived_at) // 1000000 AS sec, unnest(pieces) AS word FROM split_lines
), windows AS (
    SELECT sec - 1 AS s, word FROM tokens UNION ALL SELECT sec AS s, word FROM tokens
)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 2) AS window_end, word, count(*)::BIGINT AS count
FROM windows GROUP BY s, word"""
