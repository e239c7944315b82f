"""Statistical tests of whether a token is uniformly random over its encoding's alphabet."""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    btrim,
    call_function,
    get,
    greatest,
    instr,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
)

from epitide.functions.arrays import bind, total
from epitide.llm.tails import chi_squared_tail, normal_tail

# Character classes for each encoding, ordered by ascending alphabet size.
ENCODINGS = {
    "decimal": ("01234", "56789"),
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (ascii_uppercase, ascii_lowercase, digits),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "url_base64": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
TESTS = ("symbol_uniformity", "class_uniformity", "runs", "serial_correlation")


def run_randomness_tests(token: Column) -> Column:
    """Return a token's `encoding`, a p-value for each of `TESTS`, and their Simes combination `p`.

    Uses the first encoding whose alphabet contains all the token's symbols, or returns null if none
    does. Small p-values are evidence against randomness. Tokens must have at least three symbols.
    """
    encodings = array(
        *(
            struct(
                lit(name).alias("name"),
                lit("".join(classes)).alias("alphabet"),
                lit(list(classes)).alias("classes"),
            )
            for name, classes in ENCODINGS.items()
        )
    )
    candidates = F.filter(
        encodings, lambda encoding: btrim(token, encoding["alphabet"]) == ""
    )

    def compute_p_values(encoding: Column, values: Column) -> Column:
        radix = length(encoding["alphabet"]).cast("double")
        return array(
            _symbol_uniformity(token, encoding["alphabet"]),
            _class_uniformity(token, encoding["classes"], radix),
            _runs(values, radix),
            _serial_correlation(values, radix),
        )

    def build_result(encoding: Column, p_values: Column) -> Column:
        scaled = transform(
            sort_array(p_values), lambda p, rank: p * len(TESTS) / (rank + 1)
        )
        fields = (p_values[i].alias(test) for i, test in enumerate(TESTS))
        return struct(
            encoding["name"].alias("encoding"), *fields, array_min(scaled).alias("p")
        )

    def run_tests(encoding: Column) -> Column:
        indices = transform(
            split(token, ""), lambda s: instr(encoding["alphabet"], s) - 1
        )
        p_values = bind(indices, lambda values: compute_p_values(encoding, values))
        return when(
            encoding.isNotNull(), bind(p_values, lambda ps: build_result(encoding, ps))
        )

    return bind(get(candidates, 0), run_tests)


def _symbol_uniformity(token: Column, alphabet: Column) -> Column:
    """Return the p-value of Pearson's chi-squared test on the symbol counts.

    The statistic is linear in the number of pairs of equal symbols. Short tokens leave most cells
    empty, so the degrees of freedom are chosen to match the exact skewness of that pair count.
    """
    n = length(token).cast("double")
    symbol_prob = 1 / length(alphabet)
    counts = transform(split(alphabet, ""), lambda s: n - length(replace(token, s)))
    equal_pairs = total(transform(counts, lambda count: count * (count - 1) / 2))
    mean = n * (n - 1) / 2 * symbol_prob
    variance = mean * (1 - symbol_prob)
    z_score = (equal_pairs - mean) / sqrt(variance)
    dof = 8 * variance / (1 + (2 * n - 6) * symbol_prob) ** 2
    return bind(dof, lambda d: chi_squared_tail(d + z_score * sqrt(2 * d), d))


def _class_uniformity(token: Column, classes: Column, radix: Column) -> Column:
    """Run Pearson's test on character class counts, which separates even short words from keys."""
    n = length(token)

    def chi_squared_term(symbols: Column) -> Column:
        expected = length(symbols) / radix * n
        other_symbols = call_function("translate", token, symbols, lit(""))
        return (n - length(other_symbols) - expected) ** 2 / expected

    return chi_squared_tail(
        total(transform(classes, chi_squared_term)), size(classes) - 1
    )


def _runs(values: Column, radix: Column) -> Column:
    """Return the two-sided runs test p-value, splitting symbols at the alphabet's midpoint."""
    n_pairs = size(values) - 1
    transitions = F.filter(
        values, lambda v, i: (v < radix / 2) != (get(values, i - 1) < radix / 2)
    )
    deviation = greatest(F.abs(size(transitions) - n_pairs / 2) - 0.5, lit(0.0))
    return 2 * normal_tail(deviation / sqrt(n_pairs / 4))


def _serial_correlation(values: Column, radix: Column) -> Column:
    """Return the two-sided p-value for the lag-1 autocorrelation of the symbols."""
    mean = (radix - 1) / 2
    variance = (radix * radix - 1) / 12
    products = transform(values, lambda v, i: (v - mean) * (get(values, i - 1) - mean))
    return 2 * normal_tail(F.abs(total(products)) / (variance * sqrt(size(values) - 1)))
