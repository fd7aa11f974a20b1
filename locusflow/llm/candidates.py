"""Extract credential candidates from text. The pattern deliberately favors recall.

A candidate is any value after a credential keyword, regardless of length or assignment syntax; a
value of 8 or more printable characters after any assignment operator; or a token of 16 or more
characters from the hex, Base32 and Base64 alphabets.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    get,
    inline,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
)

from locusflow.functions.barriers import compute_once
from locusflow.llm.corpus import column_named
from locusflow.storage.scratch import stage

# Suffixes of credential names, matched case-insensitively.
CREDENTIAL_WORDS = (
    "auth",
    "authorization",
    "bearer",
    "credential",
    "credentials",
    "key",
    "pass",
    "passcode",
    "passphrase",
    "passwd",
    "password",
    "pin",
    "pwd",
    "secret",
    "token",
)
_CONTEXT_CHARS = 48

ASSIGNMENT_OPERATOR = r"[=:]={0,2}+>?+(?!//)[ \t]*+"
QUOTE = "[\"'`]"
_PRINTABLE = r"""(?:(?!</)[!-~&&[^"'`,;]])"""
# Check the last three letters first so that most words skip the full keyword comparison.
_KEYWORD_SUFFIXES = "".join(
    f"[{''.join(sorted({w[i] for w in CREDENTIAL_WORDS}))}]" for i in (-3, -2, -1)
)
_AFTER_KEYWORD = rf"""(?=[ \t"'=:>\]])(?<=(?i:{_KEYWORD_SUFFIXES}))(?<=(?i:{"|".join(CREDENTIAL_WORDS)}))"""
# Whitespace alone counts as a separator unless the next token is a key, as in "secret key = ...".
_KEY_VALUE_SEPARATOR = (
    rf"""(?:[ \t]*+(?:{ASSIGNMENT_OPERATOR}|>)|[ \t]++(?![\w.-]*+["']?+[ \t]*+[=:]))"""
)
_KEYWORD_PREFIX = rf"""{_AFTER_KEYWORD}["'\]]{{0,2}}+(?:[ \t]++is\b)?+{_KEY_VALUE_SEPARATOR}{QUOTE}?+"""
_KEYWORD_VALUE = rf"""(?<=")[^"\n]++(?=")|(?<=')[^'\n]++(?=')|{_PRINTABLE}++"""
_PADDING = rf"""(?:(?!{_AFTER_KEYWORD})={{1,2}}+(?![!#-~]|"\S))?"""
_LONG_TOKEN = rf"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{{16,}}+{_PADDING}"
_CANDIDATE = f"({_KEYWORD_PREFIX})({_KEYWORD_VALUE})|({ASSIGNMENT_OPERATOR}{QUOTE}?+)({_PRINTABLE}{{8,}}+)|({_LONG_TOKEN})"

# A single regex pass wraps every candidate in this delimiter. Existing occurrences in the text are
# first replaced with another control character.
_MARK, _STAND_IN = "\x01", "\x02"


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Return one row per candidate, with the context a reviewer or the random forest needs.

    The output columns are ``doc_id``, ``start`` (zero-based code point offset), ``candidate``, the
    text ``before`` and ``after`` it, and ``path``, read from the column named by the ``path``
    argument. Other columns are ignored. Null and empty texts have no candidates, long texts are
    searched in full, and duplicate rows produce duplicate candidates.
    """
    texts_df = docs.select(
        "doc_id", column_named(path).cast("string").alias("path"), "text"
    )
    sanitized = replace("text", lit(_MARK), lit(_STAND_IN))
    marked = regexp_replace(sanitized, _CANDIDATE, f"$1$3{_MARK}$2$4$5{_MARK}")
    split_df = compute_once(
        compute_once(texts_df, {"marked": marked}).filter(
            col("marked").contains(_MARK)
        ),
        {"parts": split("marked", _MARK), "serial": monotonically_increasing_id()},
    )

    def build_candidate(index: Column) -> Column:
        def get_part(offset: int) -> Column:
            return get("parts", index + offset)

        before = concat_ws("", *map(get_part, (-3, -2, -1)))
        return struct(
            index.alias("number"),
            (length(get_part(-1)) + length(get_part(0))).alias("advance"),
            get_part(0).alias("candidate"),
            right(before, lit(_CONTEXT_CHARS)).alias("before"),
            left(get_part(1), lit(_CONTEXT_CHARS)).alias("after"),
        )

    candidate_indices = sequence(lit(1), size("parts") - 1, lit(2))
    candidates_df = stage(
        split_df.select(
            "serial",
            "doc_id",
            "path",
            inline(transform(candidate_indices, build_candidate)),
        )
    )
    end = F.sum("advance").over(Window.partitionBy("serial").orderBy("number"))
    start = (end - length("candidate")).alias("start")
    return candidates_df.select("doc_id", start, "candidate", "before", "after", "path")
