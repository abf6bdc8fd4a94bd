"""Word splitting shared by indexing and querying.

Words are maximal runs of Unicode letters, digits and underscore.  Case and
accents are kept, so ``Data`` and ``data`` are different terms and
``Node.js`` gives ``Node`` and ``js``.  Spark evaluates the pattern with
Java regular expressions inside generated code, no Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Index and query words: runs of letters, digits and underscore.
WORD_PATTERN = r"[\p{L}\p{N}_]+"
# Title tokens for the text vectoriser: runs of letters and digits only.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Array of the words of ``text`` in order (null text gives null)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(pattern), 0)
