"""Text expressions: tokenizers and cleaning steps as native Spark SQL.

Java's ``\\w`` is ASCII-only, so word characters are spelled with Unicode
classes (``\\p{L}`` letters, ``\\p{N}`` digits).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Word tokens of reviews: runs of letters, digits and apostrophes.
WORD_APOS = r"[\p{L}\p{N}']+"
# Word tokens for retrieval: runs of letters and digits.
WORD_ALNUM = r"[\p{L}\p{N}]+"
URL_PATTERN = r"https?://\S+"
EMAIL_PATTERN = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9.\-]+\.[A-Za-z]{2,}"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text, pattern: str = WORD_APOS, lower: bool = True) -> Column:
    """Array of the pattern's matches in (optionally lower-cased) text, in order."""
    t = col_of(text)
    if lower:
        t = F.lower(t)
    return F.regexp_extract_all(t, F.lit(pattern), 0)


def is_blank(text) -> Column:
    """Null, empty or only white space (Unicode aware)."""
    t = col_of(text)
    return t.isNull() | ~t.rlike(r"(?U)\S")


def collapse_spaces(text) -> Column:
    return F.trim(F.regexp_replace(col_of(text), r"(?U)\s+", " "))


@F.pandas_udf(T.StringType())
def _nfd_strip(texts):
    import unicodedata

    def one(t):
        if t is None:
            return None
        return "".join(ch for ch in unicodedata.normalize("NFD", t) if not unicodedata.combining(ch))

    return texts.map(one)


def strip_accents(text) -> Column:
    """Decompose to NFD and drop combining marks.

    Spark SQL has no Unicode normalisation function, so this one step runs as
    an Arrow-batched pandas UDF (vectorised transfer, no per-row JVM round trip).
    """
    return _nfd_strip(col_of(text))


# Sentence boundary: white space after a run of terminal marks.
SENTENCE_BREAK = r"(?<=[.!?])(?U)\s+"
# Negation cues: not, no, never, nothing, and words ending in n't (whole words).
WORD_CHARS = r"[\p{L}\p{N}']"
NEGATION_CUE = r"(?<![\p{L}\p{N}'])(?:not|no|never|nothing|[\p{L}\p{N}']*n't)(?![\p{L}\p{N}'])"
CLAUSE_MARKS = ".,;:!?"
# A whole word that is not a negation cue.
WORD_NOT_CUE = (r"(?i)(?<![\p{L}\p{N}'])(?!(?:not|no|never|nothing|[\p{L}\p{N}']*n't)(?![\p{L}\p{N}']))"
                r"([\p{L}\p{N}']+)")


def sentences(text) -> Column:
    """Array of trimmed, non-empty sentences."""
    parts = F.split(col_of(text), SENTENCE_BREAK, -1)
    return F.filter(F.transform(parts, lambda s: F.regexp_replace(s, r"(?U)^\s+|\s+$", "")),
                    lambda s: F.length(s) > 0)


def mark_negation(text) -> Column:
    """Struct (text, n_marked): every word after a negation cue up to the next
    clause mark gets ``NEG_``; cues are not marked; a clause with no closing
    mark is left as it is."""
    marks = "[" + "".join("\\" + c for c in CLAUSE_MARKS) + "]"
    pieces = F.regexp_extract_all(col_of(text), F.lit(rf"(?s)[^{CLAUSE_MARKS}]*{marks}+|[^{CLAUSE_MARKS}]+$"), 0)
    cue_split = rf"(?is)^(.*?{NEGATION_CUE})(.*)$"
    word_not_cue = WORD_NOT_CUE

    def one(p):
        closed = p.rlike(rf"{marks}$")
        has_cue = p.rlike("(?is)" + NEGATION_CUE)
        head = F.regexp_extract(p, cue_split, 1)
        tail = F.regexp_extract(p, cue_split, 2)
        marked = F.concat(head, F.regexp_replace(tail, word_not_cue, "NEG_$1"))
        n = F.size(F.regexp_extract_all(tail, F.lit(word_not_cue), 0))
        use = closed & has_cue
        return F.struct(F.when(use, marked).otherwise(p).alias("t"), F.when(use, n).otherwise(F.lit(0)).alias("n"))

    parts = F.transform(pieces, one)
    return F.struct(F.array_join(F.transform(parts, lambda s: s["t"]), "").alias("text"),
                    F.aggregate(parts, F.lit(0), lambda acc, s: acc + s["n"]).alias("n_marked"))


# Contraction rewrites, applied in this order (irregular forms first).
CONTRACTIONS = [("won't", "will not"), ("can't", "cannot"), ("shan't", "shall not"), ("n't", " not"),
                ("'re", " are"), ("'s", " is"), ("'d", " would"), ("'ll", " will"), ("'t", " not"),
                ("'ve", " have"), ("'m", " am")]


def expand_contractions(text) -> Column:
    """Struct (text, n_rewrites) after the case-insensitive rewrites in order."""
    t = col_of(text)
    n = F.lit(0)
    for pat, rep in CONTRACTIONS:
        rx = "(?i)" + pat
        n = n + F.size(F.regexp_extract_all(t, F.lit(rx), 0))
        t = F.regexp_replace(t, rx, rep)
    return F.struct(t.alias("text"), n.alias("n_rewrites"))


def mask_personal_data(text) -> Column:
    """E-mail addresses to <email>, http(s) URLs to <url>, white space collapsed."""
    t = F.regexp_replace(col_of(text), EMAIL_PATTERN, "<email>")
    t = F.regexp_replace(t, r"(?U)https?://\S+", "<url>")
    return collapse_spaces(t)


def normalize(text) -> Column:
    """Lower-case, drop URLs and e-mails, fold accents, space out punctuation,
    collapse white space.  Idempotent."""
    t = F.lower(col_of(text))
    t = F.regexp_replace(t, r"(?U)https?://\S+", "")
    t = F.regexp_replace(t, EMAIL_PATTERN, "")
    t = strip_accents(t)
    t = F.regexp_replace(t, r"(?U)([^\p{L}\p{N}'\s])", " $1 ")
    return collapse_spaces(t)
