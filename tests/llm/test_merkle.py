from collections.abc import Iterator
from hashlib import sha256
from unicodedata import category

from pyspark.sql import functions as F

from tallyhouse.llm.merkle import (
    fingerprint_documents,
    tree_similarity,
    locate_edits,
    merkle_tree,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_cartesian,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_same_rows, make_dataframe, collect_rows


def reference_phrases(paragraph: str) -> Iterator[str]:
    buffer = ""
    for character in paragraph:
        buffer += character
        if category(character).startswith("P"):
            yield buffer
            buffer = ""
        elif len(buffer) == 36:
            yield buffer[:24]
            buffer = buffer[24:]
    if buffer:
        yield buffer


def reference_tree(text: str | None) -> tuple[str, dict[str, int]]:
    """Return the Merkle root hash and the weight of each node."""

    def add_node(content: str, weight: int) -> str:
        weights[digest := sha256(content.encode()).hexdigest()] = weight
        return digest

    weights, section_hashes, leaf_hashes = {}, "", ""
    paragraphs = (text or "").split("\n")
    for paragraph_no, paragraph in enumerate(paragraphs, 1):
        weights |= {phrase: len(phrase) for phrase in reference_phrases(paragraph)}
        leaf_hashes += (leaf_hash := add_node("P" + paragraph, 1))
        if not paragraph or leaf_hash[0] in "01" or paragraph_no == len(paragraphs):
            section_hashes = section_hashes + add_node("S" + leaf_hashes, 1)
            leaf_hashes = ""
    return add_node("D" + section_hashes, 1), weights


def compute_checked_similarities(spark, pairs: list[tuple]) -> list[float]:
    """Return the similarity of each text pair, asserting that it matches the Python reference."""
    trees = make_dataframe(spark, pairs, "a string, b string").select(
        *(merkle_tree(F.col(name)).alias(name) for name in "ab")
    )
    similarities = [
        value
        for (value,) in collect_rows(
            trees.select(tree_similarity(F.col("a"), F.col("b")))
        )
    ]
    for value, pair in zip(similarities, pairs, strict=True):
        left, right = (reference_tree(text)[1] for text in pair)
        shared_weight = sum(left[node] for node in left.keys() & right)
        assert value == shared_weight / sum((left | right).values())
    return similarities


def find_edits(spark, old: list[tuple], new: list[tuple]):
    return locate_edits(
        *(fingerprint_documents(documents(spark, rows)) for rows in (old, new))
    )


def test_fingerprints_match_reference_for_edge_cases(spark):
    extra_rows = [
        (20, "\n" * 50_000),
        (21, "a\n"),
        (22, "a"),
        (23, "a\n\nb"),
        (24, "a\r\nb"),
    ]
    fingerprinted = fingerprint_documents(make_edge_case_documents(spark, *extra_rows))
    expected = [
        (doc_id, reference_tree(text)[0])
        for doc_id, text, *_ in EDGE_CASE_ROWS + extra_rows
    ]
    assert_same_rows(fingerprinted.select("doc_id", "fingerprint"), expected)
    assert_no_python_udf_or_cartesian(fingerprinted)
    assert collect_rows(fingerprint_documents(documents(spark, []))) == []


def test_similarity_is_weighted_jaccard_of_nodes(spark):
    text = generate_text(600, 1)
    long_text = generate_text(100_000, 2, line_words=2)
    pairs = [
        (text, text),
        (None, ""),
        (text, generate_text(600, 3)),
        ("a\nb", "b\na"),
        ("a\na", "a"),
    ]
    pairs += [
        (text, text[: len(text) * 2 // 3]),
        (long_text, "new\n" + long_text),
        (text, None),
    ]
    similarities = compute_checked_similarities(spark, pairs)
    assert (
        similarities[:3] == [1, 1, 0]
        and max(similarities[3:]) < 1
        and 0.6 < similarities[5] < 0.7
    )


def test_single_paragraph_remains_similar_after_edits(spark):
    sentences, unrelated = (
        generate_text(300, seed).replace("\n", ". ") for seed in (5, 6)
    )
    unpunctuated = "".join(chr(0x20000 + i) for i in range(600))
    pairs = [
        (sentences, "One more word " + sentences),
        (sentences, sentences[:-1] + "\r🙂?!"),
    ]
    pairs += [(unpunctuated, unpunctuated[:400] + "x" * 200), (sentences, unrelated)]
    insert_score, append_score, replace_score, unrelated_score = (
        compute_checked_similarities(spark, pairs)
    )
    assert (
        min(insert_score, append_score) > 0.85
        and replace_score > 0.5
        and unrelated_score < 0.02
    )


def test_locates_added_and_removed_paragraphs(spark):
    old = generate_text(2400, 4).split("\n")
    new = [
        *old[:20],
        "inserted",
        *old[20:100],
        "changed",
        *old[101:150],
        *old[151:],
        old[0],
    ]

    def make_edit_row(change: str, paragraphs: list[str], index: int) -> tuple:
        return (
            1,
            change,
            index,
            len("".join(paragraphs[:index])) + index,
            len(paragraphs[index]),
        )

    edits = find_edits(
        spark, [(1, "\n".join(old)), (2, "same")], [(1, "\n".join(new)), (2, "same")]
    )
    removed = [make_edit_row("removed", old, i) for i in (100, 150)]
    added = [make_edit_row("added", new, i) for i in (20, 101, 200)]
    assert_same_rows(edits.drop("section"), removed + added)


def test_locate_edits_handles_edge_cases(spark):
    old = [(1, "a\nb"), (2, "gone"), (2, "gone"), (3, None), (None, "x")]
    new = [(1, "b\na"), (3, ""), (4, "new"), (None, "x\nyz")]
    expected = [
        (1, "reordered", None, None, None),
        (2, "removed", 0, 0, 4),
        (4, "added", 0, 0, 3),
        (None, "added", 1, 2, 2),
    ]
    assert_same_rows(find_edits(spark, old, new).drop("section"), expected)
    assert collect_rows(find_edits(spark, [], [])) == []
