"""Name keys that link box-score players to draft picks.

The two feeds spell names differently (case, punctuation, apostrophe style, suffixes, spacing), so both sides
are reduced to a key before the join. All steps are JVM regular expressions; ``(?U)`` makes word boundaries
and whitespace Unicode-aware, so accented letters count as letters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode punctuation character (general category P): hyphens and both apostrophes, not symbols like $.
PUNCTUATION = r"\p{P}"
WHITESPACE_RUN = r"(?U)\s+"
EDGE_WHITESPACE = r"(?U)^\s+|\s+$"
# Generational suffixes removed from the end of a name key.
FINAL_SUFFIX = r"(?U)\b(jr|sr|i|ii|iii|iv|v)$"
# Words removed anywhere in a name key.
JUNIOR = r"(?U)\bjunior\b"
SENIOR = r"(?U)\bsenior\b"
# Suffixes the looser, earlier key removes anywhere in the name.
ANY_SUFFIX = r"(?U)\b(jr|sr|ii|iii|iv)\b"


def _squish(c: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(c, EDGE_WHITESPACE, ""), WHITESPACE_RUN, " ")


def name_key(name: Column | str) -> Column:
    """The join key of a display name.

    Lower-case; delete punctuation (a deleted hyphen fuses the words around it); collapse whitespace; delete
    one final suffix word if it ends the text (a trailing space protects it); delete the words junior and
    senior anywhere; trim and collapse again.
    """
    c = F.col(name) if isinstance(name, str) else name
    c = F.lower(c)
    c = F.regexp_replace(c, PUNCTUATION, "")
    c = F.regexp_replace(c, WHITESPACE_RUN, " ")
    c = F.regexp_replace(c, FINAL_SUFFIX, "")
    c = F.regexp_replace(c, JUNIOR, "")
    c = F.regexp_replace(c, SENIOR, "")
    return _squish(c)


def name_key_loose(name: Column | str) -> Column:
    """The earlier, looser key: delete jr, sr, ii, iii and iv anywhere; keep i, v, junior and senior."""
    c = F.col(name) if isinstance(name, str) else name
    c = F.lower(c)
    c = F.regexp_replace(c, PUNCTUATION, "")
    c = F.regexp_replace(c, ANY_SUFFIX, "")
    return _squish(c)
