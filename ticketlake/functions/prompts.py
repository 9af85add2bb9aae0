"""Column expressions for building language model prompts and parsing replies."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from ticketlake.functions.binding import bind
from ticketlake.functions.text import UNICODE_WHITE_SPACE, strip
from ticketlake.schema import TICKET_ID_PATTERN

RATING_INSTRUCTION = (
    "Score the passage for the query from 0 to 10. Reply with the number alone."
)
ANSWER_INSTRUCTION = "Answer from the passages and cite ticket ids in square brackets."

_DECIMAL = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?\z"
_INNERMOST_BRACKETS = r"\[([^\[\]]*+)\]"


def build_rating_prompt(
    question: Column | str, passage: Column | str, instruction: str = RATING_INSTRUCTION
) -> Column:
    """Build a prompt to rate a passage's relevance to a question. A null question is treated as empty."""
    question_text = coalesce(question, lit(""))
    return concat(
        lit(f"{instruction}\n\nQuery: "), question_text, lit("\nPassage: "), passage
    )


def build_grounded_prompt(
    question: Column | str, context: Column | str, instruction: str = ANSWER_INSTRUCTION
) -> Column:
    """Build a prompt to answer a question from the given context. A null question is treated as empty."""
    question_text = coalesce(question, lit(""))
    return concat(
        lit(f"{instruction}\n\nContext:\n"),
        context,
        lit("\n\nQuestion: "),
        question_text,
        lit("\nAnswer:"),
    )


def parse_numeric_reply(reply: Column | str) -> Column:
    """Parse the whole reply as a finite decimal number. Return null otherwise, e.g. for ``8/10`` or ``nan``."""
    number = regexp_extract(strip(reply, UNICODE_WHITE_SPACE), _DECIMAL, 0).try_cast(
        "double"
    )
    # Adding zero normalizes -0.0 to 0.0.
    return bind(number, lambda value: when(F.abs(value) < math.inf, value + 0.0))


def rating(reply: Column | str) -> Column:
    """Return the reply's numeric score without clamping, or 0 if it cannot be parsed."""
    return coalesce(parse_numeric_reply(reply), lit(0.0))


def citations(reply: Column | str) -> Column:
    """Extract the sorted, distinct ticket ids that a reply cites as ``[T-1]`` or ``[T-1, T-2]``."""
    bracket_contents = regexp_extract_all(reply, lit(_INNERMOST_BRACKETS), 1)
    tokens = transform(
        split(concat_ws(",", bracket_contents), ","), lambda token: trim(token)
    )
    return sort_array(
        array_distinct(F.filter(tokens, lambda token: token.rlike(TICKET_ID_PATTERN)))
    )
