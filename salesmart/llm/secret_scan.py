"""Secret scans: single credentials, and credentials whose parts lie near each other.

Three kinds of span are secrets by their own form: an assignment to a name such as
``password`` (``assign``), a cloud access key id (``access``) and a long
hexadecimal string (``hex``). Other parts are too common to report alone: account
identifiers, short or unnamed secrets, and endpoints. They are linked by an
interval join: parts of one text meet when the gap from the end of one to the start
of the other is at most one scope, however long they are, and a weak part is reported only if its scope holds both an identifier and
a secret. An ``access`` span counts as an identifier there, and ``assign`` and
``hex`` spans as secrets.

Everything is a column expression or a join on short rows; texts never leave the
scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.words import let, text_of, unused

SCOPE = 200

#: Kind: pattern, the group that must have a least length, that length. A greedy run
#: with a least length matches just where the same run without one is long enough.
PATTERNS = {
    "assign": (r"(?i)(password|passwd|secret|token|api_?key)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "identifier": (r"(?i)\b(client_?id|user_?name|user|login|account|access_?key_?id)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9@._-]+)", 2, 3),
    "weak": (r"(?i)\b(pwd|pass|passphrase|credential|private_?key|auth)[\x22\x27]?\x20*[:=]\x20*[\x22\x27]?([A-Za-z0-9+/_.=@!-]+)", 2, 4),
    "endpoint": (r"(?i)\b(https?|jdbc:[a-z]+|postgresql|mysql|mongodb|redis|amqp|ftp)://[^\x20\x09-\x0D\x22\x27<>]+", 0, 8),
}
KINDS = list(PATTERNS)  #: in the order that breaks ties between spans with the same start
N_BASE = 3  #: the first kinds are reported by themselves
IDENTIFIERS = [KINDS.index("access"), KINDS.index("identifier")]
SECRETS = [KINDS.index("assign"), KINDS.index("hex"), KINDS.index("weak")]

_SPANS_TYPE = "array<struct<start: int, kind: int, end: int>>"
#: Running sums are built in runs of this length, so that many matches in one text stay cheap.
_RUN = 512


def _sums_before(lengths: str) -> str:
    """SQL for the sum of the elements before each element of an int array."""

    def scan(of: str) -> str:
        start = "named_struct('a', CAST(array() AS array<int>), 's', 0)"
        return f"aggregate({of}, {start}, (z, v) -> named_struct('a', concat(z.a, array(z.s)), 's', z.s + v), z -> z.a)"

    runs = f"transform(sequence(0, (size({lengths}) - 1) div {_RUN}), r -> slice({lengths}, r * {_RUN} + 1, {_RUN}))"
    totals = scan("transform(runs, r -> aggregate(r, 0, (s, v) -> s + v))")
    return let("runs", runs, f"flatten(zip_with(runs, {totals}, (r, t) -> transform({scan('r')}, v -> v + t)))")


def _spans(kind: str) -> Column:
    """All spans of one kind in ``body``, in code points: matches give their lengths, the text between them the gaps."""
    pattern, group, least = PATTERNS[kind]
    p = f"r'{pattern}'"
    lengths = f"""named_struct(
        'n', transform(regexp_extract_all(body, {p}, 0), x -> length(x)),
        'value', transform(regexp_extract_all(body, {p}, {group}), x -> length(x)),
        'gap', transform(split(body, {p}, -1), x -> length(x)))"""
    steps = "zip_with(slice(m.gap, 1, size(m.n)), m.n, (gap, n) -> gap + n)"
    span = f"IF(m.value[i] >= {least}, named_struct('start', b + m.gap[i], 'kind', {KINDS.index(kind)}, 'end', b + steps[i]), NULL)"
    placed = f"filter(transform({_sums_before('steps')}, (b, i) -> {span}), s -> s IS NOT NULL)"
    return F.expr(f"IF(body RLIKE {p}, {let('m', lengths, let('steps', steps, placed))}, CAST(array() AS {_SPANS_TYPE}))")


def _has(kinds: list[int]) -> Column:
    return F.expr(f"exists(parts, p -> p.kind IN ({', '.join(map(str, kinds))}))")


def _linked(parts: DataFrame, scope: int) -> DataFrame:
    """text_key and ``linked``, the weak parts of each text whose scope holds an identifier and a secret.

    Texts are compared once however many documents share them. The join's key holds
    the text and a stretch of one scope's length, so a text full of parts spreads
    over many tasks, and a stretch has room for few parts. A part stands in every
    stretch that it covers.
    """
    complete = parts.where(_has(IDENTIFIERS) & _has(SECRETS) & _has(list(range(N_BASE, len(KINDS)))))
    each = complete.groupBy("text_key").agg(F.first("parts").alias("parts")).select("text_key", F.inline("parts"))
    first, last = F.floor(F.col("start") / scope), F.floor(F.col("end") / scope)
    weak = each.where(F.col("kind") >= N_BASE).withColumn("stretch", F.explode(F.sequence(first - 1, last + 1)))
    near = each.select("text_key", F.explode(F.sequence(first, last)).alias("stretch"), F.col("start").alias("from"), F.col("end").alias("to"), F.col("kind").alias("other"))
    met = weak.join(near, ["text_key", "stretch"]).where((F.col("from") - F.col("end") <= scope) & (F.col("start") - F.col("to") <= scope))
    whole = met.groupBy("text_key", "start", "kind", "end").agg(
        F.bool_or(F.col("other").isin(IDENTIFIERS)).alias("named"), F.bool_or(F.col("other").isin(SECRETS)).alias("secret"))
    return whole.where("named AND secret").groupBy("text_key").agg(F.collect_list(F.struct("start", "kind", "end")).alias("linked"))


def scan_secrets(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE) -> DataFrame:
    """One row per row of ``docs``: doc_id, text_key, ``base`` and ``spans``.

    ``spans`` holds (start, kind, end) in code points, end exclusive, ordered by
    start and kind; kind indexes ``KINDS``. ``base`` are the spans that are secrets
    by their own form, ``spans`` adds the linked parts. ``text_key`` is the MD5 of
    the text. Null and empty texts have no spans; repeated rows are kept.
    """
    read = docs.select(F.col(doc_id).alias("doc_id"), text_of(text).alias("body"))
    parts = read.select("doc_id", F.md5("body").alias("text_key"), F.array_sort(F.concat(*[_spans(k) for k in KINDS])).alias("parts")).checkpoint()
    linked = _linked(parts, scope)
    base = F.expr(f"filter(parts, p -> p.kind < {N_BASE})")
    spans = F.when(F.col("linked").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "linked")))
    return parts.join(linked, "text_key", "left").withColumn("base", base).select("doc_id", "text_key", "base", spans.alias("spans"))


def span_list(spans: str) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = ", ".join(f"'{k}'" for k in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', element_at(array({names}), s.kind + 1), s.start, s.end)), ',')")


def redact_secrets(docs: DataFrame, text: str = "text", mark: str = "[secret]", scope: int = SCOPE) -> DataFrame:
    """``docs`` with every span of ``scan_secrets`` replaced by ``mark``; other columns, rows and clean texts stay as they are."""
    key, own = unused(docs.columns, "text_key"), unused(docs.columns, "secret_spans")
    keyed = docs.withColumn(key, F.md5(text_of(text)))
    found = scan_secrets(docs.select(F.lit(0).alias("doc_id"), F.col(text).alias("text")), scope=scope)
    spans = found.where(F.size("spans") > 0).groupBy(F.col("text_key").alias(key)).agg(F.first("spans").alias(own))
    piece = f"concat(z.out, substring({text}, z.at + 1, greatest(s.start - z.at, 0)), IF(s.start >= z.at, '{mark}', ''))"
    rebuilt = F.expr(
        f"aggregate({own}, named_struct('out', '', 'at', 0), (z, s) -> named_struct('out', {piece}, 'at', greatest(z.at, s.end)), "
        f"z -> concat(z.out, substring({text}, z.at + 1)))")
    masked = keyed.join(spans, key, "left").withColumn(text, F.when(F.col(own).isNull(), F.col(text)).otherwise(rebuilt))
    return masked.select(*docs.columns)
