"""Finding credentials in texts with a trigram index, asked for what each rule's pattern demands."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.llm.tables import lower_ascii, read_table
from zonepulse.llm.trigram_query import trigram_query
from zonepulse.session import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, the group whose length counts, and that group's least length.

    The index is asked for the trigrams that ``pattern`` makes mandatory. A
    rule whose pattern has none reads every text.
    """

    kind: str
    pattern: str
    group: int
    least: int

    def trigram_query(self) -> list[list[str]]:
        """The rule's condition as alternatives of trigrams that must all occur."""
        return trigram_query(self.pattern)


RULES = (
    Rule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]{24,}", 0, 24),
)


def _row_key(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("string"), F.lit(""))


def candidates(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Documents that may match each rule: ``key, kinds``.

    Builds the postings (trigram, document) of all trigrams that the rules
    need, and intersects them per alternative by counting: a document stays
    if it occurs in the postings of every trigram of one alternative.
    """
    asked = [(r.kind, n, t) for r in rules for n, q in enumerate(r.trigram_query()) for t in q]
    grams = sorted({t for _, _, t in asked})
    if not grams:
        return docs.select(F.lit("").alias("key"), F.array(F.lit("")).alias("kinds")).limit(0)
    text = F.col("folded")
    postings = docs.select(_row_key(F.col("doc_id")).alias("key"), lower_ascii(F.col("text")).alias("folded")).select(
        "key", F.explode(F.array_compact(F.array(*[F.when(F.contains(text, F.lit(g)), F.lit(g)) for g in grams]))).alias("gram")
    )
    found = [
        F.when(F.size(F.array_except(F.array(*map(F.lit, query)), F.col("grams"))) == 0, F.lit(rule.kind))
        for rule in rules
        for query in rule.trigram_query()
    ]
    return (
        postings.groupBy("key")
        .agg(F.collect_set("gram").alias("grams"))
        .select("key", F.array_distinct(F.array_compact(F.array(*found))).alias("kinds"))
        .where(F.size("kinds") > 0)
    )


def _with_candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``docs`` as the struct ``doc`` beside the kinds whose trigram query it passes."""
    found = materialize(docs.sparkSession, candidates(docs, rules))
    return docs.select(F.struct(docs["*"]).alias("doc"), _row_key(docs["doc_id"]).alias("key")).join(found, "key", "left").select("doc", "kinds")


def _is_candidate(rule: Rule) -> Column:
    return F.lit(True) if not rule.trigram_query() else F.coalesce(F.array_contains("kinds", rule.kind), F.lit(False))


def _pieces(text: Column, rule: Rule) -> Column:
    """A text as ``gap, match, value`` in order; the last piece is a gap alone."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )


def _running_sums(lengths: Column) -> Column:
    """Sums up to each place: every step adds the sums that end twice as far back as in the step before."""
    steps = F.sequence(F.lit(0), F.ceil(F.log2(F.size(lengths))).cast("int"))
    return F.aggregate(
        steps,
        lengths,
        lambda sums, step: F.transform(
            sums, lambda total, at: total + F.coalesce(F.get(sums, at - F.pow(F.lit(2), step).cast("int")), F.lit(0))
        ),
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """``start, order, stop`` of each match that is long enough, in code points, end exclusive."""
    length = lambda part: F.coalesce(F.char_length(part), F.lit(0))

    def located(pieces: Column) -> Column:
        lengths = F.transform(pieces, lambda piece: length(piece["gap"]) + length(piece["match"]))
        stops = F.flatten(F.transform(F.array(lengths), _running_sums))
        matches = F.transform(
            F.arrays_zip(pieces.alias("piece"), stops.alias("stop")),
            lambda x: F.when(
                F.char_length(x["piece"]["value"]) >= rule.least,
                F.struct((x["stop"] - length(x["piece"]["match"])).alias("start"), F.lit(order).alias("order"), x["stop"].alias("stop")),
            ),
        )
        return F.array_compact(matches)

    # The pieces are the only element of an array, so that they are computed once.
    found = F.flatten(F.transform(F.array(_pieces(text, rule)), located))
    none = F.array().cast("array<struct<start:int,order:int,stop:int>>")
    return F.when(_is_candidate(rule) & text.rlike(rule.pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret in every text: ``doc_id, spans``, one row per input row.

    ``spans`` is an array of ``start, kind, stop`` in code points (end
    exclusive), by start and then in the order of ``rules``. Matches of one
    rule are leftmost and don't overlap; those of different rules may. Null
    or empty texts have no spans; other columns are ignored.

    Only documents that pass a rule's trigram query are searched with its
    pattern. The index never loses a match: it holds all rows, and repeated
    doc_ids share their postings, which only adds candidates.
    """
    text = F.coalesce(F.col("doc.text"), F.lit(""))
    spans = F.array_sort(F.concat(*[_spans(text, r, n) for n, r in enumerate(rules)]))
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    named = F.transform(
        spans, lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["order"]).alias("kind"), s["stop"].alias("stop"))
    )
    return _with_candidates(docs.select("doc_id", "text"), rules).select("doc.doc_id", named.alias("spans"))


def _masked(rule: Rule, mask: str):
    """A piece of a text with its match masked if it is long enough."""
    return lambda piece: F.concat(
        piece["gap"],
        F.when(F.char_length(piece["value"]) >= rule.least, F.lit(mask)).otherwise(F.coalesce(piece["match"], F.lit(""))),
    )


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mask``; all columns and rows stay.

    ``n_chars``, where present, follows the new text. Texts without secrets,
    null and empty ones included, stay as they are.
    """
    text = F.col("doc.text")
    found = _with_candidates(docs, rules)
    for rule in rules:
        clean = F.array_join(F.transform(_pieces(text, rule), _masked(rule, mask)), "")
        changed = F.when(_is_candidate(rule) & text.rlike(rule.pattern), clean).otherwise(text)
        found = found.withColumn("doc", F.col("doc").withField("text", changed))
    if "n_chars" in docs.columns:
        length = F.when(text.isNull(), F.col("doc.n_chars")).otherwise(F.char_length(text).cast(docs.schema["n_chars"].dataType))
        found = found.withColumn("doc", F.col("doc").withField("n_chars", length))
    return found.select("doc.*")


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: secrets of each kind and all spans as ``kind:start:end``, with their SHA-256."""
    found = find_secrets(read_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    text = F.array_join(
        F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ","
    )
    return found.select(
        "doc_id", *[count(r.kind).alias(f"n_{r.kind}") for r in RULES], text.alias("spans")
    ).withColumn("base_sha256", F.sha2("spans", 256))
