"""Helpers for composite series keys that encode several attributes in one string."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, split


def split_key(
    key: Column | str, names: Sequence[str], separator: str = "-"
) -> list[Column]:
    """Split a composite key into one column per name. Missing trailing parts are null.

    Parts are matched by position, so a separator inside one part shifts the later ones.
    """
    parts = split(key, re.escape(separator))
    return [get(parts, index).alias(name) for index, name in enumerate(names)]
