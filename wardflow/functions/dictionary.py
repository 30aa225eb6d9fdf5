"""The variable dictionary: which chart item codes measure which of 32 variables.

Each rule names a variable, its item codes, an optional plausibility range on
the numeric value, and the unit conversion its output column applies.  The
rules compile into SQL expression text (``CASE WHEN itemid IN (...)``) that
Spark parses once on the JVM side, so classification, range checks and
conversions run inside whole-stage codegen next to the scan, with no Python
in the hot path.

Some choices here look odd but are deliberate parts of the extract's
definition: glucose code 1529 is classified but not on the allowlist, so it never
reaches an extract, while code 152 is allowlisted but unclassified and so
yields all-empty rows; 22561 is the only five-digit code; paco2 (a pressure)
is scaled like a percentage; spo2 stays on 0-100 while sao2 becomes 0-1.
Callers can pass their own rules and allowlist.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_CHANGE = "none"
FAHRENHEIT_OR_CELSIUS = "temperature"
PERCENT_OR_FRACTION = "fraction"


@dataclass(frozen=True)
class Rule:
    """One dictionary rule: item codes of a variable and their validity test.

    The test is ``low < v`` and ``v < high`` (``v <= high`` when
    ``high_inclusive``); a bound of ``None`` is not tested.  A rule with
    ``checked`` false accepts every value, NULL included.
    """

    var_id: int
    column: str
    codes: tuple[int, ...]
    low: float | None = None
    high: float | None = None
    high_inclusive: bool = False
    checked: bool = False
    transform: str = NO_CHANGE


def _checked(var_id, column, codes, low, high, high_inclusive=False, transform=NO_CHANGE):
    return Rule(var_id, column, codes, low, high, high_inclusive, True, transform)


def _plain(var_id, column, codes, transform=NO_CHANGE):
    return Rule(var_id, column, codes, transform=transform)


# The 33 rules of the pre-ICU extract, in output order: variable id, column,
# item codes, plausibility range (vital signs only) and unit conversion.
RULES: tuple[Rule, ...] = (
    _checked(1, "hr", (211, 220045), 0, 300),
    _checked(2, "sbp", (51, 442, 455, 6701, 220050, 220179), 0, 400),
    _checked(3, "dbp", (8368, 8440, 8441, 8555, 220051, 220180), 0, 300),
    _checked(4, "map", (52, 443, 456, 6702, 220052, 220181, 225312), 0, 300),
    _checked(5, "resp", (615, 618, 220210, 224690), 0, 70),
    _checked(6, "temp", (678, 223761), 70, 120, transform=FAHRENHEIT_OR_CELSIUS),
    _checked(6, "temp", (676, 223762), 10, 50, transform=FAHRENHEIT_OR_CELSIUS),
    _checked(7, "spo2", (646, 220277), 0, 100, high_inclusive=True),
    _checked(8, "glucose", (807, 811, 1529, 3744, 3745, 220621, 225664, 226537), 0, None),
    _plain(9, "base_excess", (74, 776, 3740, 4196, 224828)),
    _plain(10, "hco3", (227443,)),
    _plain(11, "fio2", (185, 186, 189, 190, 3420, 3421, 3422, 8517, 223835),
           transform=PERCENT_OR_FRACTION),
    _plain(12, "ph", (780, 860, 1126, 1673, 1880, 3839, 4202, 4753, 8387, 220274, 220734, 223830)),
    _plain(13, "paco2", (778,), transform=PERCENT_OR_FRACTION),
    _plain(14, "sao2", (834, 3495, 3609, 8532), transform=PERCENT_OR_FRACTION),
    _plain(15, "ast", (770, 220587)),
    _plain(16, "bun", (781, 1162, 3737, 225624)),
    _plain(17, "alp", (773, 3728, 22561)),
    _plain(18, "calcium", (786, 816, 1522, 3746, 225625, 225667)),
    _plain(19, "chloride", (788, 1523, 3747, 220602, 226536)),
    _plain(20, "creatinine", (791, 1525, 3750, 220615)),
    _plain(21, "bilirubin_direct", (225651,)),
    _plain(22, "bilirubin_total", (225690,)),
    _plain(23, "lactic_acid", (818, 1531, 225668)),
    _plain(24, "magnesium", (821, 1532, 220635)),
    _plain(25, "potassium", (829, 1535, 3792, 227442, 227464)),
    _plain(26, "troponin", (851, 227429)),
    _plain(27, "hematocrit", (813, 3761, 220545, 226540)),
    _plain(28, "hemoglobin", (814, 3759, 220228)),
    _plain(29, "ptt", (825, 1533, 227466)),
    _plain(30, "wbc", (861, 1127, 1542, 4200, 220546)),
    _plain(31, "fibrinogen", (806, 1528, 227468)),
    _plain(32, "platelets", (828,)),
)

# The extract's item allowlist: every dictionary code except glucose code 1529,
# plus code 152, which no rule classifies.
ALLOWLIST_REMOVED = (1529,)
ALLOWLIST_ADDED = (152,)


def dictionary_codes(rules: tuple[Rule, ...] = RULES) -> list[int]:
    return sorted({code for rule in rules for code in rule.codes})


def default_allowlist(rules: tuple[Rule, ...] = RULES) -> list[int]:
    codes = set(dictionary_codes(rules)) - set(ALLOWLIST_REMOVED) | set(ALLOWLIST_ADDED)
    return sorted(codes)


ALLOWLIST: tuple[int, ...] = tuple(default_allowlist())


def variable_columns(rules: tuple[Rule, ...] = RULES) -> list[tuple[int, str, str]]:
    """(var_id, column, transform) of each variable, in output order, once each."""
    seen: dict[int, tuple[int, str, str]] = {}
    for rule in rules:
        seen.setdefault(rule.var_id, (rule.var_id, rule.column, rule.transform))
    return [seen[k] for k in sorted(seen)]


VARIABLE_NAMES: tuple[str, ...] = tuple(name for _, name, _ in variable_columns())


def _num(x: float) -> str:
    """A double literal in Spark SQL."""
    return f"{float(x)!r}D"


def _codes(codes) -> str:
    return ", ".join(str(int(c)) for c in codes)


def _case(branches: list[tuple[str, str]]) -> str:
    """``CASE WHEN c1 THEN v1 ... END`` from (condition, value) SQL pairs."""
    return "CASE " + " ".join(f"WHEN {c} THEN {v}" for c, v in branches) + " END"


def accepts_sql(rule: Rule, value: str) -> str:
    """SQL text of a rule's validity test on the value column ``value``."""
    if not rule.checked:
        return "TRUE"
    tests = [f"{value} IS NOT NULL"]
    if rule.low is not None:
        tests.append(f"{value} > {_num(rule.low)}")
    if rule.high is not None:
        tests.append(f"{value} {'<=' if rule.high_inclusive else '<'} {_num(rule.high)}")
    return " AND ".join(tests)


def var_code_sql(itemid: str = "itemid", rules: tuple[Rule, ...] = RULES) -> str:
    return _case([(f"{itemid} IN ({_codes(r.codes)})", str(r.var_id)) for r in rules])


def var_id_sql(itemid: str = "itemid", value: str = "valuenum",
               rules: tuple[Rule, ...] = RULES) -> str:
    """SQL text of the first rule that lists the item code and accepts the value.

    Codes whose values need no test are looked up in a map.  With a branch for each of
    their rules, Spark's generated method for wide rows would pass 8,000 bytes of
    bytecode, and the JVM interprets such methods instead of compiling them.
    """
    tested: list[tuple[str, str]] = []
    untested: dict[int, int] = {}
    for r in rules:
        codes = [c for c in r.codes if c not in untested]
        if not r.checked:
            untested |= dict.fromkeys(codes, r.var_id)
        elif codes:
            tested.append((f"{itemid} IN ({_codes(codes)}) AND {accepts_sql(r, value)}", str(r.var_id)))
    if untested:
        pairs = ", ".join(f"{code}, {vid}" for code, vid in untested.items())
        tested.append(("TRUE", f"map({pairs})[{itemid}]"))
    return _case(tested)


def converted_sql(value: str, transform: str) -> str:
    """SQL text of a variable's output value after its unit conversion."""
    if transform == FAHRENHEIT_OR_CELSIUS:
        return (f"CASE WHEN {value} < 50 THEN {value} "
                f"WHEN {value} > 70 THEN ({value} - 32.0D) / 1.8D END")
    if transform == PERCENT_OR_FRACTION:
        return (f"CASE WHEN {value} > 100 THEN 1.0D WHEN {value} <= 1 THEN {value} "
                f"WHEN {value} > 1 THEN {value} / 100.0D END")
    return value


def var_code(itemid: str = "itemid", rules: tuple[Rule, ...] = RULES) -> Column:
    """The variable an item code belongs to, by code alone; NULL outside the dictionary."""
    return F.expr(var_code_sql(itemid, rules))


def var_id(itemid: str = "itemid", value: str = "valuenum",
           rules: tuple[Rule, ...] = RULES) -> Column:
    """The variable of an event once its value passes the rule's plausibility test."""
    return F.expr(var_id_sql(itemid, value, rules))


def celsius(value: Column) -> Column:
    """Temperature in degrees Celsius: values below 50 are kept, above 70 converted from F."""
    return F.when(value < 50, value).when(value > 70, (value - F.lit(32.0)) / F.lit(1.8))


def fraction(value: Column) -> Column:
    """A percentage or fraction as a fraction: above 100 is 1, at most 1 kept, else / 100."""
    return (F.when(value > 100, F.lit(1.0))
            .when(value <= 1, value)
            .when(value > 1, value / F.lit(100.0)))


def variable_name(vid: str = "var_id", rules: tuple[Rule, ...] = RULES) -> Column:
    """The output column name of a variable id."""
    return F.expr(_case([(f"{vid} = {k}", f"'{name}'") for k, name, _ in variable_columns(rules)]))


def wide_columns(vid: str = "var_id", value: str = "valuenum",
                 rules: tuple[Rule, ...] = RULES) -> list[Column]:
    """One column per variable, in output order: the converted value where ``vid`` matches."""
    return [F.expr(f"CAST(CASE WHEN {vid} = {k} THEN {converted_sql(value, transform)} END "
                   f"AS DOUBLE) AS {name}")
            for k, name, transform in variable_columns(rules)]


DICTIONARY_SCHEMA = ("itemid int, dict_var_id int, dict_column string, dict_low double, "
                     "dict_high double, dict_high_inclusive boolean, dict_checked boolean, "
                     "dict_transform string")


DICTIONARY_SCHEMA_COLUMNS = tuple(part.strip().split(" ")[0]
                                  for part in DICTIONARY_SCHEMA.split(","))


def dictionary_frame(spark, rules: tuple[Rule, ...] = RULES):
    """The dictionary as a small table, one row per item code (a fixed 130 or so rows)."""
    rows = [(code, r.var_id, r.column,
             None if r.low is None else float(r.low), None if r.high is None else float(r.high),
             r.high_inclusive, r.checked, r.transform)
            for r in rules for code in r.codes]
    return spark.createDataFrame(rows, DICTIONARY_SCHEMA)


def lookup_accepts(value: Column) -> Column:
    """The validity test of a dictionary row joined to an event (see ``dictionary_frame``)."""
    low_ok = F.col("dict_low").isNull() | (value > F.col("dict_low"))
    high_ok = (F.col("dict_high").isNull()
               | F.when(F.col("dict_high_inclusive"), value <= F.col("dict_high"))
               .otherwise(value < F.col("dict_high")))
    # Codes outside the dictionary have no row to join and are never accepted.
    matched = F.col("dict_var_id").isNotNull()
    return matched & (~F.col("dict_checked") | (value.isNotNull() & low_ok & high_ok))


def lookup_value(value: Column) -> Column:
    """The converted value of an event joined to its dictionary row."""
    kind = F.col("dict_transform")
    return (F.when(kind == F.lit(FAHRENHEIT_OR_CELSIUS), celsius(value))
            .when(kind == F.lit(PERCENT_OR_FRACTION), fraction(value))
            .otherwise(value)).cast("double")
