"""Title normalisation for fuzzy catalogue matching.

Unicode NFKC has no Spark built-in, so the normaliser is a vectorised (Arrow-batched)
pandas UDF; it only maps one string to another and holds no state.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship this module's code with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Signs dropped before comparing titles: trademark, registered, copyright.
DROPPED_SIGNS = "™®©"
_SUBTITLE = re.compile(r":| - ")
_SPACES = re.compile(r"\s+")


def norm_text(s: str | None) -> str | None:
    """Signs removed, NFKC, lower case, other non letter/digit/space -> space, spaces collapsed.

    The signs go first: NFKC would otherwise turn the trademark sign into the letters "TM".
    """
    if s is None:
        return None
    s = "".join(c for c in s if c not in DROPPED_SIGNS)
    s = unicodedata.normalize("NFKC", s).lower()
    s = "".join(c if (c.isalpha() or c.isdigit() or c.isspace()) else " " for c in s)
    return _SPACES.sub(" ", s).strip()


def main_text(s: str | None) -> str | None:
    """Title cut before its first ':' or ' - ', then normalised."""
    if s is None:
        return None
    return norm_text(_SUBTITLE.split(s, maxsplit=1)[0])


@pandas_udf(StringType())
def _norm_udf(titles: pd.Series) -> pd.Series:
    return titles.map(norm_text, na_action="ignore")


@pandas_udf(StringType())
def _main_udf(titles: pd.Series) -> pd.Series:
    return titles.map(main_text, na_action="ignore")


def norm_title(title: Column) -> Column:
    return _norm_udf(title)


def main_title(title: Column) -> Column:
    return _main_udf(title)
