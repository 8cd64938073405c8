"""Business classification rules as Column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def threshold_segment(days: Column | str, orders: Column | str, revenue: Column | str) -> Column:
    """Seven customer segments from recency, order count and revenue; first match wins.

    A NULL input fails every test that reads it, so such customers fall to New.
    """
    d, n, m = _c(days), _c(orders), _c(revenue)
    return (
        F.when((d < 90) & (n >= 10) & (m > 5000), "Champion")
        .when((d < 90) & (n >= 5), "Loyal")
        .when((d < 180) & (m > 2000), "Potential Loyalist")
        .when((d < 90) & (n < 5), "Recent")
        .when((d >= 180) & (d < 365), "At Risk")
        .when(d >= 365, "Lost")
        .otherwise("New")
    )


# RFM segment table: segment name -> the three-digit codes it lists, in the
# order the segments are tested. These are the codes that match as the
# table is written.
RFM_SEGMENT_CODES = {
    "Champions": ["445", "454", "455", "544", "545", "554", "555"],
    "Loyal Customers": ["335", "344", "345", "354", "355", "435", "444", "543"],
    "Potential Loyalists": [
        "323", "333", "341", "342", "351", "352", "353", "423", "431", "432", "433", "441",
        "442", "451", "452", "453", "531", "532", "533", "541", "542", "551", "552", "553",
    ],
    "Recent Customers": ["311", "411", "412", "421", "422", "511", "512"],
    "Promising": [
        "313", "314", "315", "413", "414", "415", "424", "425", "513", "514", "515", "521",
        "522", "523", "524", "525",
    ],
    "Customers Needing Attention": ["324", "325", "334", "343", "434", "443", "534", "535"],
    "About To Sleep": ["213", "221", "231", "241", "251", "312", "321", "331"],
    "At Risk": [
        "135", "142", "143", "145", "152", "153", "224", "225", "234", "235", "242", "243",
        "244", "245", "252", "253", "254", "255",
    ],
    "Cannot Lose Them": ["144", "154", "155", "214", "215"],
    "Hibernating": ["233", "322", "332"],
    "Lost": ["111", "112", "121", "131", "141", "151"],
}

# Codes the written table meant to list but loses to a quoting slip (several
# codes inside one string literal); the repaired mapping adds them back to
# the segment whose row lists them.
RFM_SLIPPED_CODES = {
    "At Risk": ["124", "125", "133", "134"],
    "Cannot Lose Them": ["113", "114", "115"],
    "Hibernating": ["122", "123", "132", "211", "212", "222", "223", "232"],
}

UNCLASSIFIED = "Unclassified"


def rfm_segment(code: Column | str, repair: bool = False) -> Column:
    """Named segment of a three-digit RFM code; unmatched or NULL codes are Unclassified."""
    code = _c(code)
    branches = []
    for name, codes in RFM_SEGMENT_CODES.items():
        listed = codes + (RFM_SLIPPED_CODES.get(name, []) if repair else [])
        branches.append((name, listed))
    first_name, first_codes = branches[0]
    expr = F.when(code.isin(first_codes), first_name)
    expr = reduce(lambda acc, b: acc.when(code.isin(b[1]), b[0]), branches[1:], expr)
    return expr.otherwise(UNCLASSIFIED)


def stock_status(on_hand: Column | str, reorder: Column | str, safety: Column | str, days: Column | str) -> Column:
    """First match: reorder, below safety stock, low stock, overstock, else normal.

    A comparison with NULL is not true, so evaluation moves to the next test.
    """
    q, r, s, d = _c(on_hand), _c(reorder), _c(safety), _c(days)
    return (
        F.when(q <= r, "Reorder Required")
        .when(q <= s, "Below Safety Stock")
        .when(d < 7, "Low Stock")
        .when(d > 90, "Overstock")
        .otherwise("Normal")
    )


def price_band(price: Column | str) -> Column:
    """Budget under 50, Standard under 200, Premium under 500, else Luxury (NULL included)."""
    p = _c(price)
    return (
        F.when(p < 50, "Budget")
        .when(p < 200, "Standard")
        .when(p < 500, "Premium")
        .otherwise("Luxury")
    )


def pct_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole x 100 as a double when whole > 0, else 0."""
    p, w = _c(part), _c(whole)
    return F.when(w > 0, p.cast("double") / w.cast("double") * 100.0).otherwise(F.lit(0.0))


def fraction_of(part: Column | str, whole: Column | str) -> Column:
    """part / whole as a double; NULL when whole is 0 or NULL (a blank measure)."""
    p, w = _c(part), _c(whole)
    return F.when(w != 0, p.cast("double") / w.cast("double"))
