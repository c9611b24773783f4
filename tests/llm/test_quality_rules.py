import random
import re
from collections import Counter
from dataclasses import replace

from classmill.llm import queries
from classmill.llm.quality_rules import (
    BASE_POLICY,
    POLICIES,
    RULES,
    ablate_rules,
    apply_policy,
    build_audit_table,
    filter_by_policy,
    mask_of,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    words,
)
from tests.sql_support import get_query_plan

BASE_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
TEXTS_BY_FAILED_RULES = {
    (): generate_text(0),
    ("too_few_words",): generate_text(1, 19),
    ("repeated_passages",): " ".join(words(2, 60) + words(2, 12)),
    ("symbol_flood", "many_symbols"): " | ".join(words(3, 60)),
    ("shouting",): generate_text(4).upper(),
    ("few_letters",): " ".join(map(str, range(1_000, 1_050))),
    ("bullet_lines",): "\n".join(f"- {generate_text(seed, 10)}" for seed in range(5)),
    ("bullet_lines", "cut_off_lines"): "\n".join(
        f"- {generate_text(seed, 10)}.." for seed in range(5)
    ),
}


def compute_expected_counts(text):
    tokens = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [
        line
        for line in (text or "").split("\n")
        if re.search(r"[^\x20\x09-\x0D]", line)
    ]
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "a ", "b ", "😀#\n", "\n", "\r\n", "\u00a0"]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)
    ]
    audit_df = build_audit_table(documents(spark, list(enumerate(texts)))).orderBy(
        "doc_id"
    )
    assert audit_df.select(BASE_COUNTS).collect() == [
        compute_expected_counts(text) for text in texts
    ]


def test_job_matches_brute_force_and_keeps_documents_labelled_good(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    rows = (
        queries.evaluate_quality_rules(spark, sample_dir)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == docs_df.count()
    for row in rows:
        assert tuple(row[name] for name in BASE_COUNTS) == compute_expected_counts(
            row.text
        )
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert all(row.kept for row in rows if row.quality == 1 and not row.base_failed)
    low_quality_kept = [row.kept for row in rows if row.quality == 0]
    assert sum(low_quality_kept) < 0.05 * len(low_quality_kept)


def test_bitmask_encodes_failed_rules_and_policies_need_only_audit_table(spark):
    audit_df = build_audit_table(
        documents(spark, list(enumerate(TEXTS_BY_FAILED_RULES.values())))
    ).orderBy("doc_id")
    assert [row.failure_bits for row in audit_df.collect()] == list(
        map(mask_of, TEXTS_BY_FAILED_RULES)
    )
    assert [row.doc_id for row in apply_policy(audit_df).filter("kept").collect()] == [
        0,
        6,
    ]
    assert [
        row.doc_id
        for row in apply_policy(audit_df, BASE_POLICY).filter("NOT kept").collect()
    ] == [1, 2]


def test_ablation_matches_reapplying_policy_without_rule(spark):
    def count_kept(policy, excluded_rule=None):
        failed_rule_sets = [
            set(failed) - {excluded_rule} for failed in TEXTS_BY_FAILED_RULES
        ]
        return sum(
            not failed & set(policy.fatal) and len(failed & set(policy.minor)) <= 1
            for failed in failed_rule_sets
        )

    audit_df = build_audit_table(
        documents(spark, list(enumerate(TEXTS_BY_FAILED_RULES.values())))
    )
    rows = {
        (row.policy_version, row.rule): row for row in ablate_rules(audit_df).collect()
    }
    for policy in POLICIES:
        for rule in RULES:
            row = rows[policy.version, rule.name]
            assert (row.n_kept, row.n_kept + row.n_regained) == (
                count_kept(policy),
                count_kept(policy, rule.name),
            )
    bullet_stats = rows[2, "bullet_lines"]
    assert (
        bullet_stats.n_broken,
        bullet_stats.always_with,
        bullet_stats.ever_with,
    ) == (2, 1 << 9, 1 << 9 | 1 << 10)
    assert (
        apply_policy(audit_df, replace(POLICIES[1], tolerated=0)).filter("kept").count()
        == 1
    )


def test_filter_preserves_columns_and_computes_metrics_once(odd_docs, no_docs):
    filtered_df = filter_by_policy(odd_docs)
    assert filtered_df.collect() == [
        row
        for row in odd_docs.collect()
        if row.text in (*EDGE_CASE_TEXTS[-3:], generate_text(3))
    ]
    assert build_audit_table(odd_docs).count() == len(EDGE_CASE_ROWS)
    assert get_query_plan(filtered_df, "formatted").count(
        "xxhash64(slice"
    ) <= 1 and "Python" not in get_query_plan(filtered_df)
    assert (
        filter_by_policy(no_docs).collect()
        == ablate_rules(build_audit_table(no_docs)).collect()
        == []
    )
