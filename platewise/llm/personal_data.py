"""Find and redact personal data with patterns and a boosted-tree model, all in Spark SQL.

Fixed formats (mail and IP addresses, payment cards, international phone numbers) are found by
pattern and confirmed by their rules. Two wide patterns propose everything else that could be private:
dense strings such as keys and passwords, and long groups of digits. Boosted trees weigh the form of
each candidate and the words before it, and those above a calibrated threshold are added. The trees
become one SQL expression, so no Python runs on the executors.
"""

from __future__ import annotations

import json
import random
import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import table_path

# Possessive repeats match the same as plain ones here, as what follows a repeat is never part of it;
# they keep very long runs linear and off the stack. \G admits a match right after the last one.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{12,}+",
    "number": r"(?<![A-Za-z0-9])[(]?[0-9](?:[() ./-]{0,2}[0-9]){6,}+(?![A-Za-z0-9])",
}
# What a text must contain for a pattern to match at all.
NEEDS = {"email": "@", "ip": ".", "phone": "+"}

_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(texts: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Adds, per pattern, the leftmost non-overlapping matches with their place in code points and up
    to 32 characters before them."""
    digits = F.col("text").rlike("[0-9]")
    none = F.array().cast("array<string>")
    with_hits = texts.select("*", *(
        F.when(digits if k not in NEEDS else F.contains("text", F.lit(NEEDS[k])), F.regexp_extract_all("text", F.lit(p), F.lit(0))).otherwise(none).alias(f"hits_{k}")
        for k, p in patterns.items()))
    # The text between the matches gives their places.
    with_gaps = with_hits.select("*", *(F.when(F.size(f"hits_{k}") > 0, F.split("text", p, -1)).otherwise(none).alias(f"gaps_{k}") for k, p in patterns.items()))
    place = """aggregate(hits_{k}, named_struct('i', 0, 'at', 0, 'found', CAST(array() AS {found})),
        (s, hit) -> named_struct('i', s.i + 1, 'at', s.at + length(gaps_{k}[s.i]) + length(hit), 'found', concat(s.found, array(named_struct(
            'start', s.at + length(gaps_{k}[s.i]), 'end', s.at + length(gaps_{k}[s.i]) + length(hit), 'value', hit, 'before', right(gaps_{k}[s.i], 32))))),
        s -> s.found) AS {k}"""
    return with_gaps.selectExpr(*texts.columns, *(place.format(k=k, found=_FOUND) for k in patterns))


def _confirmed(kind: str) -> Column:
    """The matches of a fixed format that pass its rules."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    rules = {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.right(part, F.lit(3)).cast("int") <= 255)),
        "card": lambda s: F.length(digits(s)).between(13, 19) & F.call_function("luhn_check", digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }
    return F.filter(kind, rules[kind])


#: Features of a candidate ``s`` as SQL; each is a number.
FEATURES = {
    "length": "length(s.value)",
    "digits": "length(regexp_replace(s.value, '[^0-9]', '')) / length(s.value)",
    "upper": "length(regexp_replace(s.value, '[^A-Z]', '')) / length(s.value)",
    "changes": "length(regexp_replace(regexp_replace(s.value, '[A-Za-z]+', 'a'), '[0-9]+', '0')) / length(s.value)",
    "joints": "length(regexp_replace(s.value, '[A-Za-z0-9]', '')) / length(s.value)",
    "n_digits": "length(regexp_replace(s.value, '[^0-9]', ''))",
    "distinct_digits": "size(array_distinct(split(regexp_replace(s.value, '[^0-9]', ''), '')))",
    "secret_word": "CAST(lower(concat(s.before, s.value)) RLIKE '(pass(word|wd|phrase)?|secret|token|key|auth|credential|bearer)[^a-z0-9]{1,4}' AS INT)",
    "number_word": "CAST(lower(s.before) RLIKE '(phone|tel|mobile|call|fax|ssn|passport|account|iban|card)[^a-z0-9]*$' AS INT)",
    "date": "CAST(s.value RLIKE '^(19|20)[0-9]{2}[-/. ]|[-/. ](19|20)[0-9]{2}$' AS INT)",
}


def made_up_examples(n: int = 4000, seed: int = 5) -> list[dict]:
    """Labelled candidates written by rule: private ones, and harmless ones of a like form."""
    rng = random.Random(seed)
    pick = lambda chars, a, b: "".join(rng.choice(chars) for _ in range(rng.randint(a, b)))
    word = lambda: pick(string.ascii_lowercase, 3, 9)
    number, hexa, alnum = string.digits, "0123456789abcdef", string.ascii_letters + string.digits
    plain = lambda: rng.choice((f"{word()} {word()} ", f"{word()}, ", f"{word()}. "))
    private = (
        lambda: (f'{plain()}{rng.choice(("token", "api key", "secret", "auth"))}{rng.choice((" = ", ": ", "="))}"', pick(hexa, 16, 64)),
        lambda: (plain(), f'{rng.choice(("password", "token", "key", "secret"))}={pick(alnum, 10, 40)}{pick(number, 1, 1)}'),
        lambda: (plain(), pick(string.ascii_uppercase, 4, 4) + pick(string.ascii_uppercase + number, 14, 18) + pick(number, 1, 1)),
        lambda: (plain(), pick(hexa, 32, 64)),
        lambda: (plain(), pick(alnum, 24, 64) + pick(number, 1, 1)),
        lambda: (plain(), pick(number, 13, 19)),
        lambda: (plain(), f"({pick(number, 3, 3)}) {pick(number, 3, 3)}-{pick(number, 4, 4)}"),
        lambda: (f"{word()} {rng.choice(('phone', 'tel', 'mobile', 'account'))} ", rng.choice(("{} {} {}", "{}-{}-{}")).format(*(pick(number, 3, 4) for _ in range(3)))),
        lambda: (plain(), f"{pick(number, 3, 3)}-{pick(number, 2, 2)}-{pick(number, 4, 4)}"),
    )
    harmless = (
        lambda: (plain(), f"{word()}-{word()}-{pick(number, 1, 4)}"),
        lambda: (plain(), f"{word()}_{word()}_{pick(number, 1, 3)}"),
        lambda: (plain(), f"/{word()}/{word()}/{pick(number, 1, 6)}"),
        lambda: (plain(), f"{word()}{word()}{pick(number, 1, 2)}"),
        lambda: (plain(), f"{rng.randint(1900, 2090)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}"),
        lambda: (plain(), f"{rng.randint(10, 28)}/{rng.randint(10, 12)}/{rng.randint(1900, 2090)}"),
        lambda: (plain(), " ".join(str(rng.randint(1, 99)) for _ in range(rng.randint(4, 9)))),
        lambda: (plain(), f"{rng.randint(1, 999)}.{pick(number, 5, 9)}"),
        lambda: (plain(), f"{rng.randint(1, 9)}000000{'0' * rng.randint(1, 6)}"),
        lambda: (plain(), "=" * rng.randint(10, 30) + pick(number, 1, 2)),
        lambda: (plain(), str(rng.randint(10**6, 10**8))),
        lambda: (plain(), f"{rng.randint(1900, 2000)} - {rng.randint(2001, 2090)}"),
    )
    out = []
    for i in range(n):
        before, value = rng.choice(private if i % 2 else harmless)()
        out.append({"before": before[-32:], "value": value, "label": i % 2})
    return out


def _split(x: np.ndarray, g: np.ndarray, rows: np.ndarray, depth: int) -> tuple | float:
    """A regression tree over the gradients of ``rows``: (feature, cut, low side, high side)."""
    value = float(g[rows].sum() / (len(rows) / 4 + 1))
    best = (g[rows].sum() ** 2 / (len(rows) + 1) + 1e-6, None)
    if depth and len(rows) >= 20:
        for f in range(x.shape[1]):
            order = rows[np.argsort(x[rows, f], kind="stable")]
            left, n = np.cumsum(g[order])[:-1], np.arange(1, len(order))
            gain = np.where(np.diff(x[order, f]) > 0, left**2 / (n + 1) + (g[rows].sum() - left) ** 2 / (len(order) - n + 1), 0)
            i = int(gain.argmax())
            if gain[i] > best[0]:
                best = (gain[i], (f, float((x[order[i], f] + x[order[i + 1], f]) / 2)))
    if best[1] is None:
        return value
    f, cut = best[1]
    high = x[rows, f] > cut
    return f, cut, _split(x, g, rows[~high], depth - 1), _split(x, g, rows[high], depth - 1)


def _as_sql(tree: tuple | float, rate: float) -> str:
    if isinstance(tree, float):
        return f"{rate * tree:.6f}D"
    f, cut, low, high = tree
    return f"IF(s.{list(FEATURES)[f]} > {cut!r}D, {_as_sql(high, rate)}, {_as_sql(low, rate)})"


def _apply(tree: tuple | float, x: np.ndarray) -> np.ndarray:
    if isinstance(tree, float):
        return np.full(len(x), tree)
    f, cut, low, high = tree
    return np.where(x[:, f] > cut, _apply(high, x), _apply(low, x))


def fit_candidate_model(spark: SparkSession, trees: int = 40, rate: float = 0.3, false_alarms: float = 0.002) -> str:
    """A SQL condition on a candidate's features that holds for private data.

    The trees learn from three quarters of the examples; the threshold is the lowest at which at most
    the share ``false_alarms`` of the other harmless ones pass."""
    schema = "array<struct<before:string,value:string,label:int>>"
    rows = (spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(made_up_examples())), schema)).alias("s"))
            .selectExpr(*(f"CAST({sql} AS DOUBLE)" for sql in FEATURES.values()), "s.label").collect())
    data = np.array(rows, dtype=float)
    x, y = data[:, :-1], data[:, -1]
    learn = np.arange(len(y)) % 8 < 6
    total, model = np.zeros(len(y)), []
    for _ in range(trees):
        g = np.where(learn, y - 1 / (1 + np.exp(-total)), 0)
        model.append(_split(x, g, np.flatnonzero(learn), 3))
        total += rate * _apply(model[-1], x)
    threshold = float(np.quantile(total[~learn & (y == 0)], 1 - false_alarms, method="higher"))
    return f"({' + '.join(_as_sql(t, rate) for t in model)}) > {max(threshold, 0.0)!r}D"


def find_personal_data(documents: DataFrame, *keep: str) -> DataFrame:
    """``doc_id``, ``text`` and ``spans`` (``kind``, ``start``, ``end``) in order of ``start``.

    Places are code points, the end exclusive. Spans of fixed formats are all there, even if they
    overlap; candidates that touch one of them, or an earlier candidate, are not. Null and empty texts
    have no spans. ``keep`` names further columns to pass on; others may have any name."""
    condition = fit_candidate_model(documents.sparkSession)
    texts = documents.select("doc_id", "text", *keep)
    found = _matches(texts, PATTERNS | CANDIDATES)
    labelled = lambda k, spans: F.transform(spans, lambda s: F.struct(F.lit(k).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    fixed = found.select(*texts.columns, *CANDIDATES, F.concat(*(labelled(k, _confirmed(k)) for k in PATTERNS)).alias("fixed"))
    free = lambda k: F.filter(k, lambda s: ~F.exists("fixed", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    fields = ", ".join(f"'{name}', CAST({sql} AS DOUBLE)" for name, sql in FEATURES.items())
    weighed = fixed.withColumns({k: free(k) for k in CANDIDATES}).withColumns({
        k: F.expr(f"filter(transform({k}, s -> named_struct('start', s.start, 'end', s.end, {fields})), s -> {condition})") for k in CANDIDATES})
    apart = weighed.withColumn("number", F.filter("number", lambda s: ~F.exists("secret", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    by_place = F.expr("array_sort(spans, (a, b) -> CASE WHEN a.start < b.start THEN -1 WHEN a.start > b.start THEN 1 WHEN a.end > b.end THEN -1 WHEN a.end < b.end THEN 1 ELSE 0 END)")
    return apart.select(*texts.columns, F.concat("fixed", *(labelled(k, F.col(k)) for k in CANDIDATES)).alias("spans")).withColumn("spans", F.coalesce(by_place, F.array()))


def redacted(text: str = "text", spans: str = "spans") -> Column:
    """The text with every span replaced by its kind in square brackets; overlapping spans are one,
    named for the first."""
    return F.expr(f"""IF({text} IS NULL OR size({spans}) = 0, {text}, aggregate({spans}, named_struct('at', 0, 'out', ''),
        (s, x) -> IF(x.start < s.at, named_struct('at', greatest(s.at, x.end), 'out', s.out),
            named_struct('at', x.end, 'out', concat(s.out, substring({text}, s.at + 1, x.start - s.at), '[', x.kind, ']'))),
        s -> concat(s.out, substring({text}, s.at + 1))))""")


def span_digests(found: DataFrame) -> DataFrame:
    """Per document, the number of spans of each fixed format and the list of all spans."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda k: F.filter("spans", lambda s: s["kind"] == k)
    kinds = found.select("doc_id", *(of(k).alias(k) for k in (*PATTERNS, *CANDIDATES)))
    return kinds.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
        F.sha2(listed(F.concat(*PATTERNS)), 256).alias("base_sha256"), listed(F.concat(*PATTERNS, *CANDIDATES)).alias("spans"))


def run_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents of ``root`` hold personal data."""
    return span_digests(find_personal_data(spark.read.parquet(table_path(root, "documents"))))
