"""Sample data and DataFrame builders for tests. All names, texts and malformed records are synthetic."""

import math
from datetime import datetime

import numpy as np
import pyarrow as pa

from patronmap.small_tables import create_small_table
from patronmap.sources.schemas import INVOICE_EXPORTS, INVOICE_LINES

COMPONENTS = ["pc1", "pc2", "pc3"]
HEADER = (
    b"InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)


def make_line(
    invoice_no="1",
    code="A1",
    text="Mug",
    quantity=1,
    at="2024-01-01 10:00",
    price=1.0,
    customer=1,
    country="Spain",
):
    return (
        invoice_no,
        code,
        text,
        quantity,
        datetime.fromisoformat(at),
        price,
        customer,
        country,
    )


# Twelve invoice lines whose features can be computed by hand.
EXAMPLE_LINES = [
    make_line("1001", "A1", "Mug", 2, "2011-01-01 18:00", 5.0, 1, "Spain"),
    make_line("1001", "A1", "Mug", 2, "2011-01-01 18:00", 5.0, 1, "Spain"),
    make_line("1002", "A2", None, 8, "2011-01-03 09:00", 1.25, 1, "France"),
    make_line(
        "1002", "A2", "Unknown Product", 8, "2011-01-03 09:00", 1.25, 1, "France"
    ),
    make_line("C1003", "A1", "Mug", -1, "2011-01-04 10:00", 5.0, 1, "Spain"),
    make_line("1004", "A1", "Mug", 1, "2011-01-10 12:00", 4.0, 2, "Italy"),
    make_line("C1005", "A3", "Lamp", -2, "2011-01-20 12:00", 5.0, 2, "Italy"),
    make_line("1006", "post", "Postage", 1, "2011-01-11 08:00", 18.0, 2, "Italy"),
    make_line("1007", "A1", "Mug", 3, "2011-01-12 08:00", 5.0, None, "Italy"),
    make_line("1008", "A1", "Mug", 3, "2011-01-05 08:00", 0.0, 3, "Spain"),
    make_line("c1009", "A1", "Mug", -3, "2011-01-05 09:00", 5.0, 1, "Spain"),
    make_line("C1010", "A1", "Mug", -1, "2011-01-06 08:00", 5.0, 4, "Spain"),
]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "NA",
    "null",
    '"',
    '""',
    'a "b", c',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "two\nlines",
    "carriage\rreturn",
    "both\r\n",
    "\n",
    " padded ",
    "#hash",
    "007",
    "crème 🎁 \ufffd",
    "nul\x00char",
    "long, " * 3000,
]

EDGE_CASE_LINES = [
    *EXAMPLE_LINES,
    *(
        make_line(f"2{i}", text, text, customer=5 + i % 3, country=text)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *(
        make_line("30", price=price, customer=8)
        for price in (math.nan, math.inf, -math.inf, None, -2.0, 0.1)
    ),
    *(
        make_line("C31", quantity=-1, price=price, customer=8)
        for price in (math.nan, math.inf, None, 0.0, 0.1)
    ),
    *(
        make_line("32", code, customer=2**62)
        for code in ("POST ", "POSTER", "Bank Charges", "m", None, "a1", "A1")
    ),
    *(
        make_line(invoice_no, customer=9, country=None)
        for invoice_no in (" C33", "c33", "A33", "32", "")
    ),
    make_line("C34", quantity=None, customer=10),
    make_line("C35", quantity=3, customer=9),
    make_line("C35", quantity=-3, customer=9),
    make_line("36", None, quantity=None, customer=11),
    make_line("37", None, at="2024-03-31 01:30:00.000250", customer=12),
    make_line("37", None, at="2024-10-27 01:30:59", customer=12),
    *[make_line("38", price=0.1, quantity=3, customer=13)] * 40,
    make_line("C39", price=0.3, quantity=-1, customer=13),
]

# Maps each raw CSV record to its expected rejection reason, or None if it is valid.
EDGE_CASE_RECORDS = {
    b"1,A1,Mug,2,2/3/2025 9:05,1.50,41.0,Spain": None,
    b"1,A1,Mug,2,2025-02-03 09:05:00,1.5,41,Spain": None,
    b'"2","007","Cup, 12"" tall","3","12/31/2024 23:59","2","42","Nerith, North"': None,
    b'C3,,"",-1,2025-02-03 09:05:00,-0.25,42,': None,
    b"4,A1, L\\R ,,2025-02-03 09:05:00,,guest,Spain": None,
    b"5,A1,Mug,1,2025-02-03 09:05:00,1,41.5,Spain": None,
    b"6,A1,Mug,1,2025-02-03 09:05:00,1,99999999999999999999,Spain": None,
    b'7,A2,"two\nlines",1,2025-03-30 01:30:00,1,43,Spain': None,
    b"8,A3,CR\xc8ME \xef\xbf\xbd ~1 \xe2\x82,1,2025-02-03 09:05:00,1,43,Sp\xffain": None,
    b'8,A3,\xff"CRME \xef\xbf\xbd ~1 ",1,2025-02-03 09:05:00,1,43,Spain': None,
    b"9,A4,\xff\xfe,1,2025-02-03 09:05:00,1,4,Spain": None,
    b"1001,A1,Mug,2,1/1/2011 18:00,5.00,1.0,Spain": None,
    b'10,A5,"' + b'x"",' * 20_000 + b'",1,2025-02-03 09:05:00,1,44,Spain': None,
    b'1,A1,12" mug,2,2/3/2025 9:05,1.50,41,Spain': "stray_quotes",
    b'1,A1,"Mug"s,2,2/3/2025 9:05,1.50,41,Spain': "stray_quotes",
    b'1,A1,"Mug,2,2/3/2025 9:05,1.50,41,Spain': "stray_quotes",
    b"": "wrong_field_count",
    b"1,A1,Mug,2,2/3/2025 9:05,1.50,41": "wrong_field_count",
    b'1,A1,"Mug",2,2/3/2025 9:05,1.50,41,Spain,': "wrong_field_count",
    b",A1,Mug,2,2/3/2025 9:05,1.50,41,Spain": "missing_invoice_no",
    b"1,A1,Mug,2,,1.50,41,Spain": "bad_invoice_date",
    b"1,A1,Mug,2,2/29/2025 9:05,1.50,41,Spain": "bad_invoice_date",
    b"1,A1,Mug,2,2025-02-03 25:10:00,1.50,41,Spain": "bad_invoice_date",
    b"1,A1,Mug,2,2025-02-03,1.50,41,Spain": "bad_invoice_date",
    b"1,A1,Mug,1.5,2/3/2025 9:05,1.50,41,Spain": "bad_quantity",
    b"1,A1,Mug, 2,2/3/2025 9:05,1.50,41,Spain": "bad_quantity",
    b"1,A1,Mug,9223372036854775808,2/3/2025 9:05,1.50,41,Spain": "bad_quantity",
    b'1,A1,Mug,2,2/3/2025 9:05,"3,75",41,Spain': "bad_unit_price",
    b"1,A1,Mug,2,2/3/2025 9:05,NaN,41,Spain": "bad_unit_price",
    b"1,A1,Mug,2,2/3/2025 9:05,1e3,41,Spain": "bad_unit_price",
}


def make_partitioned_df(spark, rows, ddl):
    """Create a DataFrame with rows spread across several partitions, like a real table."""
    return spark.createDataFrame(create_small_table(spark, rows, ddl).toArrow(), ddl)


def invoice_lines(spark, rows):
    return make_partitioned_df(spark, rows, INVOICE_LINES.ddl)


def make_export(spark, records, file_name="day1.csv", header=HEADER):
    return make_partitioned_df(
        spark,
        [
            (file_name, record_no, raw)
            for record_no, raw in enumerate([header, *records], start=1)
        ],
        INVOICE_EXPORTS.ddl,
    )


def make_customer_table(spark, **columns):
    """Create a customer DataFrame with sequential IDs starting at 1."""
    n_rows = len(next(iter(columns.values())))
    return spark.createDataFrame(
        pa.table({"customer_id": np.arange(1, n_rows + 1), **columns})
    )


def make_score_table(spark, points, **columns):
    component_scores = np.asarray(points, dtype=float).T
    return make_customer_table(
        spark,
        **{f"pc{i}": scores for i, scores in enumerate(component_scores, start=1)},
        **columns,
    )


def make_blobs(n_points, seed=0, spread=1.0):
    """Return points sampled from three isotropic Gaussian clusters, along with their cluster labels."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 3, n_points)
    return (
        np.array([[0, 0, 0], [10, 0, 0], [0, 10, 5]])[labels]
        + spread * rng.normal(size=(n_points, 3)),
        labels,
    )


def make_skewed_points(n_points, seed=0):
    """Return heavy-tailed points with a dense cluster, two extreme outliers and a third of the points identical."""
    rng = np.random.default_rng(seed)
    points = rng.standard_t(3, size=(n_points, 3)) * [3, 1.5, 1]
    points[: n_points // 3] = [0.1, 0.2, 0.3]
    points[n_points // 3 : n_points // 2] = 6 + 0.01 * rng.normal(
        size=(n_points // 2 - n_points // 3, 3)
    )
    points[-2:] = [[4000, 0, 0], [0, -90, 90]]
    return points
