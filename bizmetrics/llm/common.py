"""Small helpers that the text operators share."""

from ..session import written

#: White space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACES = " \\t\\n\\x0B\\f\\r"
