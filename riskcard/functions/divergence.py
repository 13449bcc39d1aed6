"""Per-bin terms of divergence metrics, and interpretation bands for their totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskcard.functions.lookups import grade

MIN_USEFUL_IV = 0.02
SUSPICIOUS_IV = 0.50
SHARE_FLOOR = 1e-6
SIGNIFICANT_PSI = 0.25

# Conventional Information Value (IV) and population stability index (PSI) bands, by upper bound.
IV_BANDS = {
    MIN_USEFUL_IV: "not useful",
    0.10: "weak",
    0.30: "medium",
    SUSPICIOUS_IV: "strong",
}
PSI_BANDS = {0.10: "no significant shift", SIGNIFICANT_PSI: "moderate shift - monitor"}


def weight_of_evidence(good_share: Column, bad_share: Column) -> Column:
    """Return ``ln(g / b)``, positive where goods are over-represented; 0 if a class is absent."""
    return _zero_unless_both_classes(
        good_share, bad_share, F.log(good_share / bad_share)
    )


def information_value(good_share: Column, bad_share: Column) -> Column:
    """Return the bin's contribution to the feature's Information Value; 0 if a class is absent."""
    term = (good_share - bad_share) * F.log(good_share / bad_share)
    return _zero_unless_both_classes(good_share, bad_share, term)


def jensen_shannon(good_share: Column, bad_share: Column) -> Column:
    """Return the bin's contribution to the Jensen-Shannon divergence; 0 if a class is absent."""
    mean = (good_share + bad_share) / 2
    term = (
        good_share * F.log(good_share / mean) + bad_share * F.log(bad_share / mean)
    ) / 2
    return _zero_unless_both_classes(good_share, bad_share, term)


def iv_band(iv: Column) -> Column:
    """Map an Information Value to its predictive strength label."""
    return grade(iv, IV_BANDS, "suspiciously strong - review for leakage")


def floored_share(bin_count: Column, total: Column) -> Column:
    """Return the bin's share, floored to avoid ``log(0)``, or null for an empty sample."""
    return F.when(total > 0, F.greatest(bin_count / total, F.lit(SHARE_FLOOR)))


def psi_term(expected_share: Column, actual_share: Column) -> Column:
    """Return the bin's contribution to the population stability index."""
    return (actual_share - expected_share) * F.log(actual_share / expected_share)


def psi_band(psi: Column) -> Column:
    """Map a population stability index to its shift severity label."""
    return grade(psi, PSI_BANDS, "significant shift")


def _zero_unless_both_classes(
    good_share: Column, bad_share: Column, value: Column
) -> Column:
    return F.when((good_share > 0) & (bad_share > 0), value).otherwise(0.0)
