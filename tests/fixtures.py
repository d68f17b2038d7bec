"""Hand-written listing rows with every edge the cleaning rules name (made up for the tests)."""

LISTINGS_CSV = """vin,stockNum,firstSeen,lastSeen,msrp,askPrice,mileage
A1,S1,2020-01-01,2020-01-31,30000,28000,10000
A1,S1,2020-01-01,2020-02-15,30000,27000,10000
A2,S1,2020-02-28,2020-03-01,20000,15000,30000
A3,S2,2020-03-10,2020-03-10,0,0,0
A4,S2,2020-04-10,2020-04-05,25000,21000,30000
A5,,2020-05-01 08:30:00,2020-05-11,40000,35000,50001.5
A6,S3,2020-06-01,n/a,18000,16000,70000
A7,S3,2020-06-01,2020-06-05,NaN,16000,5000
A8,S3,2020-06-01,2020-06-05,18000,call,5000
A9,S4,2020-07-01,2020-07-03,22000,20000,90000
A9,S4,2020-07-01,2020-07-09,22000,,90000
,S5,2020-08-01,2020-08-02,10000,9000,120000
"""

# vin -> (ask_price, days_on_market, serving mileage)
EXPECTED_CLEAN = {
    "A1": (27000.0, 45, 10000),
    "A2": (15000.0, 2, 30000),
    "A3": (0.0, 0, 0),
    "A4": (21000.0, -5, 30000),
    "A5": (35000.0, 10, 50002),
    "A6": (16000.0, None, 70000),
    "A9": (20000.0, 2, 90000),
    None: (9000.0, 1, 120000),
}

# stock_num -> (avg_price, avg_mileage, num_listings)
EXPECTED_SUMMARY = {
    "S1": (21000.0, 20000.0, 2),
    "S2": (10500.0, 15000.0, 2),
    "S3": (16000.0, 70000.0, 1),
    "S4": (20000.0, 90000.0, 1),
    "S5": (9000.0, 120000.0, 0),
    None: (35000.0, 50001.5, 1),
}


def csv_lines(extra_columns=False, header=None, line_end="\n"):
    lines = LISTINGS_CSV.strip("\n").split("\n")
    if header is not None:
        lines[0] = header
    if extra_columns:
        lines = [lines[0] + ",dealerID,brandName,modelName"] + [
            line + f',{i},Brand{i},"Model, trim {i}"' for i, line in enumerate(lines[1:])
        ]
    return line_end.join(lines) + line_end
