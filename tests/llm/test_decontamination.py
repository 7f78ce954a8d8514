"""Test winnowing-based decontamination against a brute-force n-gram search."""

import random
import re

import pytest

from stopwise.llm.decontamination import contamination_report, drop_contaminated
from stopwise.sources.literal import create_literal_df
from tests.llm.corpus import documents, random_words, with_conflicting_columns
from tests.support import capture_join_row_counts, collect_rows


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple[set, set]:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), window)
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                item_ids.add(item_id)
    return hit_positions, item_ids - {None}


def benchmark(spark, items):
    return with_conflicting_columns(
        create_literal_df(spark, items, "item_id bigint, text string")
    )


@pytest.mark.parametrize(
    ("window", "alphabet"), [(13, ["a", "B"]), (5, ["É", "é", "7", "x_y"])]
)
def test_report_matches_brute_force_on_repetitive_texts(spark, window, alphabet):
    rng = random.Random(window)

    def random_text(length: int) -> str:
        return "".join(
            rng.choice(alphabet) + rng.choice([" ", ", ", "\n"]) for _ in range(length)
        )

    items = [
        (n, random_text(length))
        for n, length in enumerate([7, 8, 9, 11, 12, 13, 14, 40, 90])
    ]
    items += [
        (20, None),
        (21, "?!"),
        (22, "Solo"),
        (23, "one two three"),
        (23, "a " * 30),
        (None, "no id"),
    ]
    texts = [random_text(rng.randrange(200)) for _ in range(150)]
    texts += [None, "", "...", "SOLO", "one two", "three", "a " * 100, "with no id"]
    rows = collect_rows(
        contamination_report(
            documents(spark, enumerate(texts)), benchmark(spark, items), window
        )
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]]
        hits, item_ids = brute_force(text, items, window)
        assert [
            pos for span in row["spans"] for pos in range(span["start"], span["end"])
        ] == sorted(hits)
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(tokenize(text)),
            len(hits),
            sorted(item_ids),
        )
        assert row["contaminated"] == (
            len(hits) > 0 and 20 * len(hits) >= row["n_words"]
        )


def test_drops_only_documents_with_at_least_five_percent_overlap(spark):
    item = random_words(0, 13)
    rows = [
        (1, random_words(1, 247) + item),
        (2, random_words(2, 248) + item),
        (3, item[:12]),
        (4, item),
        (4, item),
        (4, "the same id"),
        (None, item),
        (None, None),
        (5, random_words(5, 200_000) + item),
    ]
    docs = documents(spark, rows)
    items = benchmark(spark, [(1, " ".join(item))])
    clean_docs = drop_contaminated(docs, items)
    assert clean_docs.columns == docs.columns
    assert sorted(str(row["doc_id"]) for row in collect_rows(clean_docs)) == [
        "2",
        "3",
        "4",
        "5",
        "None",
    ]
    assert contamination_report(docs, items).where("n_hit = 13").count() == 6


def test_shared_preamble_does_not_cause_join_explosion(spark):
    preamble = random_words(0, 12)
    suffixes = [random_words(n + 1, 10) for n in range(1000)]
    items = benchmark(
        spark, [(n, " ".join(preamble + suffix)) for n, suffix in enumerate(suffixes)]
    )
    texts = [
        (n, random_words(5000 + n, 9) + preamble + random_words(9000 + n, 9))
        for n in range(4000)
    ]
    with capture_join_row_counts(spark) as join_row_counts:
        report = contamination_report(
            documents(spark, [*texts, (-1, preamble + suffixes[7][:1])]), items
        )
        assert report.where("n_hit > 0").select(
            "doc_id", "n_hit", "item_ids"
        ).collect() == [(-1, 13, [7])]
    assert 0 < sum(join_row_counts) < 10 * (1000 + 4000)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    docs = documents(spark, [(1, "some words"), (2, None)])
    items = benchmark(spark, [(1, "some words")])
    assert contamination_report(docs.limit(0), items).count() == 0
    assert drop_contaminated(docs, items.limit(0)).count() == 2
