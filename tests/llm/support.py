"""Synthetic test data and brute-force reference implementations of the operators."""

import random
import re
from collections import defaultdict
from itertools import combinations


def generate_text(num_words: int, seed: int, words_per_line: int = 10) -> str:
    """Generate random words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    words = ("".join(rng.choices("bdfgklmnprstaeiouéß", k=6)) for _ in range(num_words))
    return "".join(
        word + " \n"[i % words_per_line == 0] for i, word in enumerate(words, 1)
    ).strip()


def replace_words(text: str, *positions: int, tag: str = "x") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{tag}edit{position}"
    return " ".join(words)


TEXT = generate_text(120, seed=1)
LONG_TEXT = generate_text(60_000, seed=2)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (None, TEXT),
    (4, TEXT),
    (4, TEXT),
    (5, TEXT),
    (6, generate_text(80, seed=3)),
    (6, generate_text(80, seed=4)),
    (None, generate_text(80, seed=5)),
    (None, None),
    (7, LONG_TEXT),
    (8, f"{LONG_TEXT}\nand more"),
    (-9, "\0 🙂 İ ẞ \u2028 日本語"),
]


def register_tables(db, data_dir: str):
    for name in ("documents", "labels", "pages", "benchmark"):
        db.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return db


def rows_of(frame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting nested structs to tuples."""

    def structs_to_tuples(value):
        if isinstance(value, list):
            return [structs_to_tuples(item) for item in value]
        return (
            tuple(map(structs_to_tuples, value.values()))
            if isinstance(value, dict)
            else value
        )

    selected_df = frame.selectExpr(*columns) if columns else frame
    return sort_rows(map(structs_to_tuples, selected_df.toArrow().to_pylist()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, repr(row)))


def plan_of(frame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


def sorted_distinct_documents(rows) -> list[tuple]:
    """Return the sorted distinct documents, replacing null text with an empty string."""
    return sort_rows({(doc_id, text or "") for doc_id, text in rows})


def shingles(words: list[str]) -> set[tuple]:
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def jaccard(a: set, b: set) -> float:
    return len(a & b) / len(a | b) if a or b else 1.0


def expected_jaccard_classes(rows, threshold: float = 0.8) -> list[tuple]:
    """Compute ``(doc_id, class_id, class_size, n_links)`` from all pairs sharing a shingle."""
    shingle_sets = [shingles((text or "").lower().split()) for _, text in rows]
    postings = defaultdict(list)
    for i, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set or [()]:
            postings[shingle].append(i)
    pairs = {
        pair
        for group in set(map(tuple, postings.values()))
        for pair in combinations(group, 2)
    }
    classes = [{i} for i in range(len(rows))]
    link_counts = [0] * len(rows)
    for i, j in pairs:
        if jaccard(shingle_sets[i], shingle_sets[j]) >= threshold:
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
            for member in (merged := classes[i] | classes[j]):
                classes[member] = merged
    return sort_rows(
        (
            row[0],
            sort_rows(rows[member][:1] for member in members)[0][0],
            len(members),
            count,
        )
        for row, members, count in zip(rows, classes, link_counts, strict=True)
    )


def tokenize_benchmark_text(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected_benchmark_hits(rows, items) -> list[tuple]:
    """Compute ``(doc_id, n_words, n_hit, item_ids, contaminated)`` by looking up every n-gram."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = tokenize_benchmark_text(text)
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[tuple(words[i : i + 13])].add(item_id)
    results = []
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text in rows:
        words = tokenize_benchmark_text(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for i in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[i : i + size])):
                    hit_positions.update(range(i, i + size))
                    matched_ids |= item_ids - {None}
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (doc_id, len(words), len(hit_positions), sorted(matched_ids), contaminated)
        )
    return sort_rows(results)


def held_out_recall_by_class(report, labels: dict[int, int]) -> tuple[float, float]:
    """Return the recall of the positive and negative classes on a report's held-out rows."""
    rows = rows_of(report.filter("held_out"), "doc_id", "predicted")
    recalls = []
    for label in (1, 0):
        correct = [
            predicted == label
            for doc_id, predicted in rows
            if labels.get(doc_id) == label
        ]
        recalls.append(sum(correct) / len(correct))
    return tuple(recalls)
