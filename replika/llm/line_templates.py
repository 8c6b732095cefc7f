"""Boilerplate lines that recur across documents, recognised by their template.

Lines go down a tree of fixed depth: first by their number of tokens, then by their leading tokens,
in which any token with a digit stands for all such tokens. A leaf can hold many templates. Each is
a line together with the lines of the leaf that agree with it in at least ``similarity`` of the
tokens after the leading ones; those that differ are variable fields, and numbers agree only if they
are equal. Lines too short for a variable field must be equal as a whole. Templates that have lines in ``least_documents``
different documents are boilerplate. Long lines do not repeat by chance, so two documents are enough.

Lines that agree in all but k tokens have one of any k + 1 parts in common. So lines are compared
only where they share a part: first with the commonest line that has it, which finds a template of
any size by one comparison for each of its lines, then those left over with one another.

Everything is an aggregate or a join of columns. Counts are partly summed before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replika.llm.tables import in_blocks, written

LEADING_TOKENS = 3
SIMILARITY = 0.7
LEAST_DOCUMENTS = 10
#: Tokens of a line that is boilerplate from two documents on.
LONG_LINE = 20
BLOCK_LINES = 1_000


def _masked(tokens: Column) -> Column:
    """Tokens with every one that has a digit replaced by a mark for a variable field."""
    return F.regexp_replace(tokens, r"\S*[0-9]\S*", "<*>")


def _lines(docs: DataFrame, id_col: str, text_col: str, least_documents: int, similarity: float) -> DataFrame:
    """(doc_id, whole, place, line, free, least, leaf) for each line that is not blank.

    ``free`` is how many tokens may differ from the template and ``least`` how many documents the
    template needs.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("whole"),
                       F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
    rows = rows.withColumn("line", F.trim(F.translate("line", "\t\r", "  "))).where("line <> ''")
    tokens = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    others = F.greatest(tokens - LEADING_TOKENS, F.lit(0))
    free = (others - F.ceil(others * similarity)).cast("int")
    leading = F.when(free > 0, _masked(F.substring_index("line", " ", LEADING_TOKENS))).otherwise(F.col("line"))
    least = F.when(tokens >= LONG_LINE, min(2, least_documents)).otherwise(least_documents)
    return rows.withColumns({"free": free, "least": least, "leaf": F.xxhash64(tokens, leading)})


def _parts(kinds: DataFrame) -> DataFrame:
    """(key, node, n, least) for each of the ``free`` + 1 parts of every line that may vary."""
    def part(i: Column) -> Column:
        start, end = (F.floor(x * F.size("tokens") / (F.col("free") + 1)).cast("int") for x in (i, i + 1))
        return F.xxhash64("leaf", i, F.slice("tokens", start + 1, end - start))

    parts = F.explode(F.transform(F.sequence(F.lit(0), F.col("free")), part)).alias("key")
    return kinds.where("free > 0").select(parts, "node", "n", "least")


def _shared(parts: DataFrame) -> DataFrame:
    """(key, rows, head) of the parts common to lines of enough documents; ``head`` is the commonest line."""
    keys = parts.groupBy("key").agg(F.count("*").alias("rows"), F.sum("n").alias("documents"),
                                    F.max("least").alias("least"), F.max(F.struct("n", "node")).alias("most"))
    return keys.where("rows > 1 and documents >= least").select("key", "rows", F.col("most.node").alias("head"))


def _agree(a: str, b: str) -> Column:
    """Whether two lines differ in no more tokens than may vary."""
    differing = F.filter(F.zip_with(f"{a}.tokens", f"{b}.tokens", lambda x, y: x != y), lambda x: x)
    return F.size(differing) <= F.col(f"{a}.free")


def _recurring(near: DataFrame, kinds: DataFrame, uses: DataFrame) -> DataFrame:
    """(node, head) of the lines whose template ``head`` has enough documents.

    ``near`` (head, node) has the lines that agree with each head, besides itself.
    """
    near = written(near.unionByName(kinds.select(F.col("node").alias("head"), "node")))
    several = near.groupBy("head").agg(F.count("*").alias("lines")).where("lines > 1").select("head")
    texts = written(near.join(several, "head").join(uses, "node").select("head", "whole"))
    documents = texts.distinct().groupBy("head").agg(F.count("*").alias("documents"))
    own = kinds.select(F.col("node").alias("head"), "n", "least").join(documents, "head", "left")
    heads = own.where(F.coalesce("documents", "n") >= F.col("least"))
    heads = heads.select("head", F.coalesce("documents", "n").alias("documents"))
    best = F.max(F.struct("documents", "head"))["head"].alias("head")
    return written(near.join(heads, "head").groupBy("node").agg(best))


def _templates(kinds: DataFrame, uses: DataFrame) -> DataFrame:
    """(node, head) of all lines that belong to a template of enough documents."""
    parts, found = written(_parts(kinds)), None
    while True:
        shared = written(_shared(parts))
        parts = written(parts.join(shared, "key"))
        pairs = parts.where("node <> head").select("head", "node").distinct()
        near = pairs.join(kinds.alias("a"), "node").join(kinds.withColumnRenamed("node", "head").alias("b"), "head")
        new = _recurring(near.where(_agree("a", "b")).select("head", "node"), kinds, uses)
        found = new if found is None else found.unionByName(new)
        kinds = written(kinds.join(new, "node", "left_anti"))
        parts = parts.select("key", "node", "n", "least").join(new, "node", "left_anti")
        if new.isEmpty():
            break
    rows = parts.join(_shared(parts).select("key", "rows"), "key").join(kinds.select("node", "tokens", "free"), "node")
    rows = written(in_blocks(rows.select("key", "rows", "node", "tokens", "free"), BLOCK_LINES))
    meet = (F.col("a.block") == F.col("b.block")) & (F.col("a.key") == F.col("b.key")) & (F.col("a.node") != F.col("b.node"))
    meet &= F.col("a.both") | (F.col("a.chunk") != F.col("b.chunk"))
    near = rows.alias("a").join(rows.alias("b"), meet & _agree("a", "b"))
    near = near.select(F.col("a.node").alias("head"), F.col("b.node").alias("node")).distinct()
    return found.unionByName(_recurring(near, kinds, uses))


def recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    least_documents: int = LEAST_DOCUMENTS, similarity: float = SIMILARITY) -> DataFrame:
    """(head, doc_id, whole, place, first) for each line that fits a template of enough documents.

    ``head`` stands for the template, ``whole`` is a hash of the document's text, ``place`` the
    line's position from 0 and ``first`` the smallest id among the documents that have the
    template, null if none has an id. Documents with equal texts count as one, so copies of a
    document do not make their lines boilerplate.
    """
    lines = _lines(docs, id_col, text_col, least_documents, similarity)
    lines = written(lines.withColumn("node", F.xxhash64("leaf", "line")))
    enough = lines.groupBy("leaf", "whole").agg(F.max("least").alias("least"))
    enough = enough.groupBy("leaf").agg(F.count("*").alias("documents"), F.max("least").alias("least"))
    enough = enough.where("documents >= least").select("leaf")
    uses = written(lines.select("leaf", "node", "whole").join(enough, "leaf").select("node", "whole").distinct())
    tokens = F.slice(F.transform(F.split("line", " "), lambda x: F.hash(x)), LEADING_TOKENS + 1, 2**31 - 1)
    kinds = lines.groupBy("node").agg(*(F.first(c).alias(c) for c in ("leaf", "free", "least", "line")))
    kinds = kinds.join(uses.groupBy("node").agg(F.count("*").alias("n")), "node")
    kinds = written(kinds.select("node", "n", "leaf", "free", "least", tokens.alias("tokens")))
    templates = _templates(kinds, uses)
    fitting = written(lines.select("doc_id", "whole", "place", "node").join(templates, "node").drop("node"))
    return fitting.join(written(fitting.groupBy("head").agg(F.min("doc_id").alias("first"))), "head")


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row (row, text, n_dropped) per row of ``docs``; ``row`` holds the document's own columns.

    ``text`` is without the lines of recurring templates. The document with the smallest id among
    those that have a template keeps its lines, so that no passage vanishes from the corpus; a
    null id comes after all others. Other lines stay as they are, blank ones included, and so do
    null texts. Rows that repeat both id and text are treated alike.
    """
    lines = recurring_lines(docs, id_col, text_col, **options)
    later = lines.where(F.coalesce(F.col("doc_id") != F.col("first"), F.col("first").isNotNull()))
    gone = later.groupBy("doc_id", "whole").agg(F.collect_set("place").alias("gone"))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own_id"), F.xxhash64(text_col).alias("own_whole"))
    joined = rows.join(gone, F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_whole") == F.col("whole")), "left")
    text = F.col("row")[text_col]
    kept = F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains("gone", i))
    return joined.select("row", F.when(F.col("gone").isNull(), text).otherwise(F.array_join(kept, "\n")).alias("text"),
                         F.coalesce(F.size("gone"), F.lit(0)).alias("n_dropped"))


def without_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with recurring lines taken out of the texts; documents that lose every line go."""
    found = drop_recurring_lines(docs, id_col, text_col, **options)
    found = found.where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return found.select(*(F.col("text") if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
