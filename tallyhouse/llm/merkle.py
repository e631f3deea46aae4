"""Fingerprint documents with Merkle trees, using only Spark SQL functions.

Leaves are the SHA-256 hashes of newline-delimited paragraphs. Each section hashes its paragraphs
and the root hashes the sections, so equal roots imply equal texts and only differing sections need
comparing. A section ends at a blank line or at a content-defined boundary (one in eight paragraphs,
chosen by hash), which keeps boundaries stable under edits even in text without blank lines.

Each leaf also stores short hashes of its phrases. These do not contribute to the root. They measure
how much of an edited paragraph is unchanged, the only similarity signal for single-paragraph text.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let, sanitize_text
from tallyhouse.sources.scratch import materialize

# A phrase ends at a punctuation mark. Long unpunctuated spans are split every 24 characters,
# provided at least 12 remain.
_PHRASE_PATTERN = r"\P{P}{24}(?=\P{P}{12})|\P{P}++\p{P}?|\p{P}"
# Mask for the low bits of a short hash, which store the node's weight (at most 36).
_WEIGHT_BITS = 0b111111


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and ``tree`` per row, without a shuffle.

    Null text is treated as empty, long text is not truncated, and duplicate rows each get a result.
    Other columns are ignored, and empty input returns an empty result.
    """
    trees = docs.select("doc_id", merkle_tree(sanitize_text()).alias("tree"))
    return trees.select("doc_id", F.col("tree.root").alias("fingerprint"), "tree")


def merkle_tree(text: Column) -> Column:
    """Build a struct of ``root`` and ``sections``; each section has a ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a ``length`` and ``phrases``. Null or empty text yields one empty
    paragraph. Runtime is linear in the text length.
    """

    # The tag provides domain separation, so nodes at different levels cannot be confused.
    def digest(tag: str, content: Column) -> Column:
        return F.sha2(F.concat_ws("", F.lit(tag), content), 256)

    def build_leaf(paragraph: Column) -> Column:
        phrases = F.regexp_extract_all(paragraph, F.lit(_PHRASE_PATTERN), 0)
        return F.struct(
            digest("P", paragraph).alias("hash"),
            F.length(paragraph).alias("length"),
            F.transform(
                phrases, lambda phrase: _pack_hash_and_weight(phrase, F.length(phrase))
            ).alias("phrases"),
        )

    def build_section(leaves: Column) -> Column:
        return F.struct(
            digest("S", leaves["hash"]).alias("hash"), leaves.alias("paragraphs")
        )

    def split_into_sections(leaves: Column) -> Column:
        def mark_boundary(leaf: Column, index: Column) -> Column:
            is_boundary = (
                (leaf["length"] == 0)
                | (leaf["hash"] < "2")
                | (index + 1 == F.size(leaves))
            )
            return F.when(is_boundary, index + 1)

        def slice_section(ends: Column, end: Column, index: Column) -> Column:
            start = F.coalesce(F.get(ends, index - 1), F.lit(0))
            return let(F.slice(leaves, start + 1, end - start), build_section)

        boundaries = F.array_compact(F.transform(leaves, mark_boundary))
        return let(
            boundaries,
            lambda ends: F.transform(ends, lambda end, i: slice_section(ends, end, i)),
        )

    def build_tree(sections: Column) -> Column:
        return F.struct(
            digest("D", sections["hash"]).alias("root"), sections.alias("sections")
        )

    paragraphs = F.split(F.coalesce(text, F.lit("")), "\n")
    return let(
        let(F.transform(paragraphs, build_leaf), split_into_sections), build_tree
    )


def tree_similarity(left: Column, right: Column) -> Column:
    """Return the weighted Jaccard similarity of two trees' nodes, from 0 to 1.

    Phrases are weighted by length; paragraphs, sections and roots have weight 1. Only identical
    texts score 1. Pass both trees as column references, since each is used several times.
    """

    def flatten_nodes(tree: Column) -> Column:
        leaves = F.flatten(tree["sections"]["paragraphs"])
        hashes = F.concat(
            leaves["hash"], tree["sections"]["hash"], F.array(tree["root"])
        )
        structural_nodes = F.transform(
            hashes, lambda node: _pack_hash_and_weight(node, F.lit(1))
        )
        return F.concat(F.flatten(leaves["phrases"]), structural_nodes)

    def sum_weights(nodes: Column) -> Column:
        zero = F.lit(0).cast("long")
        return F.aggregate(
            nodes, zero, lambda acc, node: acc + node.bitwiseAND(_WEIGHT_BITS)
        )

    def weighted_jaccard(pair: Column) -> Column:
        return sum_weights(F.array_intersect(pair[0], pair[1])) / sum_weights(
            F.array_union(pair[0], pair[1])
        )

    similarity = let(
        F.array(flatten_nodes(left), flatten_nodes(right)), weighted_jaccard
    )
    return F.when(left["root"] == right["root"], 1.0).otherwise(similarity)


def locate_edits(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two outputs of ``fingerprint_documents`` without reading the text.

    Each row has ``doc_id``, ``change``, and the ``section``, ``paragraph``, ``start`` (all
    zero-based) and ``length`` of a paragraph ``removed`` from the old text or ``added`` to the new.
    If paragraphs only moved, the document gets one ``reordered`` row with no position. A document
    present on only one side is reported as entirely removed or added. Null is a valid id, and if an
    id has several versions, the one with the greatest fingerprint is used.
    """
    combined = old.select("doc_id", F.col("tree").alias("removed")).unionByName(
        new.select("doc_id", F.col("tree").alias("added")), allowMissingColumns=True
    )
    pairs = combined.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in ("removed", "added"))
    )
    changed = materialize(
        pairs.filter(~F.col("removed.root").eqNullSafe(F.col("added.root")))
    )
    versions = changed.unpivot("doc_id", ["removed", "added"], "change", "tree")
    sections = versions.repartition("doc_id").select(
        "doc_id", "change", F.posexplode("tree.sections").alias("section", "node")
    )
    lengths = F.col("node.paragraphs.length")
    n_chars = F.aggregate(lengths, F.size(lengths), lambda acc, length: acc + length)
    sections = sections.select(
        "*",
        F.col("node.hash"),
        _exclusive_prefix_sum(F.size(lengths), "section").alias("paragraph"),
        _exclusive_prefix_sum(n_chars, "section").alias("start"),
    )
    exploded_leaves = F.posexplode("node.paragraphs").alias("place", "leaf")
    leaves = _find_unmatched_nodes(sections).select("*", exploded_leaves)
    leaves = leaves.select(
        "doc_id",
        "change",
        "section",
        (F.col("paragraph") + F.col("place")).alias("paragraph"),
        (
            F.col("start")
            + _exclusive_prefix_sum(F.col("leaf.length") + 1, "place", "section")
        ).alias("start"),
        "leaf.length",
        "leaf.hash",
    )
    edits = (
        _find_unmatched_nodes(leaves)
        .drop("hash")
        .withColumnRenamed("doc_id", "edited_id")
    )
    doc_edits = changed.select("doc_id").join(
        edits, F.expr("doc_id <=> edited_id"), "left"
    )
    return doc_edits.drop("edited_id").fillna("reordered", ["change"])


def _pack_hash_and_weight(content: Column, weight: Column) -> Column:
    """Pack a hash and a weight into one long.

    Spark's array set operations run in linear time only for simple types.
    """
    return F.xxhash64(content).bitwiseAND(~_WEIGHT_BITS) + weight


def _exclusive_prefix_sum(
    value: Column, order_col: str, *partition_cols: str
) -> Column:
    return (
        F.sum(value).over(
            Window.partitionBy("doc_id", "change", *partition_cols).orderBy(order_col)
        )
        - value
    )


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Pair equal nodes across a document's two versions in order, and return the unmatched ones."""
    occurrence_window = Window.partitionBy("doc_id", "hash", "change").orderBy(
        "paragraph"
    )
    return (
        nodes.withColumn("copy", F.row_number().over(occurrence_window))
        .withColumn(
            "n_versions",
            F.count("*").over(Window.partitionBy("doc_id", "hash", "copy")),
        )
        .filter(F.col("n_versions") == 1)
        .select(nodes.columns)
    )
