"""Text expressions of the citation job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.numeric import strip_whitespace

# Marker that asks the model for a reference.
CITATION_MARKER = "[START_REF]"
# Characters deleted from a completion (nothing is put in their place).
DELETED_CHARACTERS = "\n\t\r"


def citation_prompt(inputs: Column) -> Column:
    """The input followed by one space and the marker; null stays null."""
    return F.concat(inputs, F.lit(" " + CITATION_MARKER))


def clean_completion(text: Column) -> Column:
    """Delete newlines, tabs and carriage returns, then strip white space at both ends."""
    return strip_whitespace(F.translate(text, DELETED_CHARACTERS, ""))
