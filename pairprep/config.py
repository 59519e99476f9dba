"""Fixed values of the line format and of text cleaning."""

# Field names of a pair line, in file order; joined by the separator they
# also form the header line that is skipped wherever it appears.
HEADER_FIELDS = ("source_address", "source_city", "target_address", "target_city")
SEPARATOR = ";"
HEADER = SEPARATOR.join(HEADER_FIELDS)

ADDRESS_FIELDS = ("source_address", "target_address")
CITY_FIELDS = ("source_city", "target_city")

# The 29 code points that count as whitespace when text is stripped:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Reasons given to rejected lines, by number of fields. They are the
# messages of a four-field record constructor called with the wrong number
# of values, and are part of the errors table's format.
ERROR_ONE_FIELD = (
    "__new__() missing 3 required positional arguments: "
    "'source_city', 'target_address', and 'target_city'"
)
ERROR_TWO_FIELDS = (
    "__new__() missing 2 required positional arguments: 'target_address' and 'target_city'"
)
ERROR_THREE_FIELDS = "__new__() missing 1 required positional argument: 'target_city'"
ERROR_TOO_MANY_FIELDS = "__new__() takes 5 positional arguments but %d were given"
ERROR_NULL_LINE = "null line"

# Line states produced by the parser.
STATUS_HEADER = "header"
STATUS_RECORD = "record"
STATUS_ERROR = "error"

# Dictionaries up to this many entries are inlined into the plan as a map
# literal; larger ones are applied with a join.
MAX_INLINE_DICTIONARY = 2000
