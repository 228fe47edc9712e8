"""Text analysis shared by matching and scoring.

Text is lower-cased (Unicode lower case, nothing else normalised). Each Han
character is one token; each maximal run of other letters or digits, kana
included, is one token; everything else separates. This is the behaviour of a
default search analyser on mixed Chinese and Latin text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expression: one Han character, or a run of letters/digits that are not Han.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Tokens of ``text`` in text order with repeats; null for null text."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def match_any(doc_tokens: Column, query_tokens: Column) -> Column:
    """True when the document shares at least one token with the query.

    A null field or a query without tokens matches nothing.
    """
    return F.coalesce(F.arrays_overlap(doc_tokens, query_tokens), F.lit(False))


def term_frequency(doc_tokens: Column, token: Column | str) -> Column:
    """Occurrences of ``token`` in the token array, without exploding it."""
    tok = F.lit(token) if isinstance(token, str) else token
    return F.size(doc_tokens) - F.size(F.array_remove(doc_tokens, tok))
