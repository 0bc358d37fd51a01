"""Word jobs against their reference SQL on the sf0.01 tables."""

import pytest

from eddy.plans import words
from tests.conftest import assert_same

CASES = [
    (words.batch_word_count, words.WORD_COUNT_BY_TAG_SQL),
    (words.tokenize_lines, words.PROSE_TOKENS_SQL),
    (words.filtered_word_count, words.FILTERED_WORD_COUNT_SQL),
    (words.word_length_pairs, words.TAG_WORD_LENGTH_SQL),
    (words.per_batch_word_counts, words.TAG_COUNTS_PER_BATCH_SQL),
    (words.blacklist_word_count_batch, words.UNBLOCKED_COUNTS_PER_BATCH_SQL),
    (words.rejected_word_total, words.REJECTED_PER_BATCH_SQL),
    (words.running_totals_changed_keys, words.CHANGED_WORD_TOTALS_SQL),
    (words.running_count_per_token, words.WORD_OCCURRENCE_COUNT_SQL),
    (words.running_snapshot_all_keys, words.HOURLY_WORD_SNAPSHOT_SQL),
    (words.word_total_lookup, words.REQUEST_WORD_TOTALS_SQL),
    (words.request_answers, words.REQUEST_EXCLAIMED_SQL),
    (words.trending_tag_words, words.TRENDING_TAG_WORDS_SQL),
    (words.sliding_word_counts_batch, words.SLIDING_WORD_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, tables_dir, duck, job, sql):
    assert_same(job(spark, tables_dir), duck, sql)
