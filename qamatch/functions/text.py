"""Text expressions: strip HTML, split into tokens, drop stop words.

All of them are built-in Spark expressions, so they run inside whole-stage
generated code with no Python on the data path.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Default cleaning: code blocks (across lines), any tag, and bare URLs, each
# replaced by one space so the words on either side stay apart.
# White space is spelled out (space, tab, LF, CR, FF, VT) so that every regex
# engine reads the class the same way.
FULL_CLEAN_PATTERN = (
    r"(?s)<pre[^>]*>[ \t\n\r\f\x0B]*<code[^>]*>.*?</code>[ \t\n\r\f\x0B]*</pre>"
    r"|<[^>]+>"
    r"|https?://[^ \t\n\r\f\x0B<]*"
)

# Markup-only cleaning: a code block on one line and any tag, removed outright.
MARKUP_ONLY_PATTERN = r"<pre><code>.*?</code></pre>|<[^>]+>"

# Separators of tokens: space, tab, line feed, carriage return, form feed, vertical tab.
TOKEN_SEPARATORS = r"[ \t\n\r\f\x0B]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: Column | str, mode: str = "full") -> Column:
    """Remove markup from an HTML body; null stays null.

    ``mode='full'`` replaces code blocks, tags and URLs with one space.
    ``mode='markup_only'`` deletes single-line code blocks and tags only, so URLs
    and multi-line code survive and neighbouring words may join.
    """
    c = _col(text)
    if mode == "full":
        return F.regexp_replace(c, FULL_CLEAN_PATTERN, " ")
    if mode == "markup_only":
        return F.regexp_replace(c, MARKUP_ONLY_PATTERN, "")
    raise ValueError(f"clean mode must be 'full' or 'markup_only', not {mode!r}")


def tokenize(text: Column | str, keep_empty: bool = False) -> Column:
    """Lower-case and split at white space; empty tokens are dropped.

    Punctuation stays attached to its word.  Null or blank text gives [].
    With ``keep_empty`` the text is split at every single white-space
    character instead, so leading and interior empty tokens are kept (trailing
    ones are dropped, and empty text gives one empty token).
    """
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    if not keep_empty:
        return F.filter(F.split(lowered, TOKEN_SEPARATORS), lambda t: t != "")
    single = TOKEN_SEPARATORS[:-1]
    trimmed = F.regexp_replace(lowered, single + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, single))
    )


def english_stop_words() -> list[str]:
    """The standard English stop-word list shipped with Spark ML (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


def remove_stop_words(tokens: Column | str, stop_words: list[str] | None = None) -> Column:
    """Drop tokens equal to a stop word, ignoring case; order and repeats are kept."""
    words = stop_words if stop_words is not None else english_stop_words()
    lowered = sorted({w.lower() for w in words})
    # A long literal IN list is planned as a hash-set lookup.
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def terms(body: Column | str, mode: str = "full") -> Column:
    """The full text pipeline: clean, tokenize and remove stop words."""
    return remove_stop_words(tokenize(clean_text(body, mode)))
