"""Small synthetic test tables with ties, skewed keys, nulls and malformed values."""

import math
import random
from datetime import UTC, date, datetime, timedelta

EDGE_CASE_MONEY = [
    None,
    "",
    " ",
    "--",
    "nan",
    "$1.2M",
    "1d",
    "$0",
    "-$500",
    "$100-$200",
    "1e999",
]
BOUNDARY_PRICES = [
    "$9,998",
    "$9,999",
    "$10,000",
    "$1,000,000",
    "$99,999,999",
    "$100,000,000",
]
EDGE_CASE_AREAS = [
    None,
    "",
    "0 sqft",
    "-5 sqft",
    "2 acres",
    "1200sqft",
    "9.99",
    "10",
    "0.23 Acres",
]
EDGE_CASE_NUMBERS = [None, "", "NaN", "4+", " 3\t", "1e1", "-0", "-1", "２"]
EDGE_CASE_DATES = [
    None,
    "",
    "02/30/21",
    "2021-2-3",
    "1/1/69",
    "12/31/68",
    "1/2/0000",
    "3/4/1500",
]
BOUNDARY_DATES = [
    "5/31/20",
    "2020-06-01",
    "12/31/2020",
    " 02/14/21\n",
    "2/15/21",
    "2/28/21",
    "3/1/21",
]
LIST_VALUES = [
    None,
    "",
    " , ",
    "Gas",
    "gas ,GAS",
    "Wall,\tCafé, gas",
    "café",
    "none",
    "Forced air,Wall",
]
WORDS = [
    "big",
    "Big",
    "café",
    "CAFÉ",
    "庭",
    "2",
    "x_y",
    "very very very",
    "🏡",
    '"a"\n\\',
]


def sale(rng):
    """Generate one raw sale. About a third share one home ID, and half share one zip code."""

    def sample_value(default, edge_cases):
        return default if rng.random() < 0.8 else rng.choice(edge_cases)

    area = rng.choice(range(500, 3000, 100))
    price = area * rng.choice([200, 250, 250, 300, 900])
    day = date(2021, 3, 3) - timedelta(days=int(rng.expovariate(1 / 70)))
    return {
        "home_id": rng.choice(["HOT", "HOT", "hot", None, f"H{rng.randrange(40)}", ""]),
        "sold_price": sample_value(f"${price:,}", EDGE_CASE_MONEY + BOUNDARY_PRICES),
        "sold_on": sample_value(
            rng.choice([f"{day}", f"{day:%m/%d/%y}"]), EDGE_CASE_DATES + BOUNDARY_DATES
        ),
        "home_type": sample_value(
            "House", [None, "", "(missing)", "house", "Condo", "Condo", "Château"]
        ),
        "year_built": sample_value(str(rng.randrange(1950, 1960)), EDGE_CASE_NUMBERS),
        "bedrooms": sample_value(str(area // 600), EDGE_CASE_NUMBERS),
        "bathrooms": sample_value("1.1", [None, "two"]),
        "livable_area": sample_value(f"{area:,} sqft", EDGE_CASE_AREAS),
        "lot_size": sample_value(
            rng.choice(["0.22 Acres", "10,000 sqft", "4200"]), EDGE_CASE_AREAS
        ),
        "listed_price": sample_value(
            f"${price + rng.randrange(-9, 9) * 1000:,}", EDGE_CASE_MONEY
        ),
        "tax_assessed_value": rng.choice([None, "$5"]),
        "annual_tax_amount": sample_value(f"${price / 80:,.2f}", EDGE_CASE_MONEY),
        "listed_on": rng.choice(EDGE_CASE_DATES),
        "city": sample_value(
            f"City {rng.randrange(45)}", [None, "", "Ärby", "\U0001d400", "Ａ"]
        ),
        "zip_code": rng.choice(
            ["00001"] * 5 + [None, "00001 ", "", "2", str(rng.randrange(99))]
        ),
        "heating": rng.choice(LIST_VALUES),
        "parking": sample_value(None, [*LIST_VALUES, f"bay {rng.randrange(99)}"]),
        "summary": sample_value(
            ", ".join(rng.choices(WORDS, k=rng.randrange(6))), [None, "!?"]
        ),
    }


def house_sales(rng, n=600):
    sales = [sale(rng) for _ in range(n)]
    sales += [*rng.choices(sales, k=n // 10), {}, {}]
    return [{"row_id": row_id, **row} for row_id, row in enumerate(sales, start=-3)]


def house_rescrapes(rng):
    start = datetime(2021, 3, 5, 22, tzinfo=UTC)
    scrapes = [
        {
            "scrape_id": scrape_id,
            "row_id": rng.choice([7, rng.randrange(60), rng.randrange(5000, 5020)]),
            "scraped_at": start + timedelta(hours=rng.randrange(0, 60, 2)),
            **sale(rng),
        }
        for scrape_id in range(250)
    ]
    return _shuffle_with_duplicates(rng, scrapes)


def price_estimates(rng):
    """Generate estimates from five models: three dense, one sparse and one with no valid prices."""
    targets = [
        (model, row_id) for model in ("Zed", "alpha", "é") for row_id in range(-3, 680)
    ]
    targets += rng.choices(targets, k=200) + [
        ("rare", rng.randrange(680)) for _ in range(90)
    ]
    estimates = [
        {
            "estimate_id": estimate_id,
            "row_id": row_id,
            "model_name": model,
            "log_price": (
                round(rng.gauss(5.6, 0.3), 1)
                if model == "Zed" or rng.random() < 0.93
                else rng.choice([None, math.nan, math.inf, -math.inf])
            ),
            "issued_at": datetime(2021, 2, 1, tzinfo=UTC),
        }
        for estimate_id, (model, row_id) in enumerate(targets)
    ]
    estimates.append(
        estimates[0] | {"estimate_id": -1, "model_name": "mute", "log_price": None}
    )
    return _shuffle_with_duplicates(rng, estimates)


def random_series_day(rng, start, n_days):
    return {
        "store_id": rng.choice([1, 1, 1, 1, 2, -3, None]),
        "item_id": rng.choice([1, 1, 1, 2, rng.randrange(30), None]),
        "sale_date": (
            None if rng.random() < 0.03 else start + timedelta(rng.randrange(n_days))
        ),
    }


def demand_history(rng):
    records = []
    for _ in range(2500):
        series_day = random_series_day(rng, date(2019, 10, 1), 458)
        units = (
            0 if series_day["item_id"] == 2 else rng.choice([None, -1, 0, *range(20)])
        )
        loaded_at = datetime(2021, 1, rng.randrange(1, 3), tzinfo=UTC)
        records.append(series_day | {"units": units, "loaded_at": loaded_at})
    return _shuffle_with_duplicates(rng, records)


def demand_csvs():
    bodies = [
        None,
        "",
        "date,store,item,sales",
        "Date,store,item,sales\n2018-01-01,1,1,1\n",
        '"date",store,item,sales\n2018-01-01,1,1,1\n',
        "\ndate,store,item,sales\n2018-01-01,1,1,1\n",
        "\ufeffdate,store,item,sales\r\n2018-01-01,1,1,\r\n\r\n2018-01-02,-1,007,NA\r\n,,,\r\n ",
        'date,store,item,sales\n"2018-01-01","1","2",""\n2018-01-01,""1"",2,3\n2018-01-01,"1,2",3\n'
        'date,store,item,sales\n2018-02-30,1,1,1\n2018-1-1,1,1,1\n2018-01-01,1,1,1.5\n"\n'
        "2018-01-01, 1,1,1\n2018-01-01,1,1\n2018-01-01,1,1,1,\n2018-01-01,1,1,1234567890123456789\n"
        "2018-01-01,1,1,123456789012345678\n2018-01-01,1,1,na\n2018-01-01,1\r1,1,1\n",
        "id,date,store,item\n1,2019-01-01,1,1\n1,2019-01-01,1,1\nNA,2019-01-01,1,1\n"
        ",2019-01-01,1,1\nx,2019-01-01,1,1\n2,2019-01-01,1,NA\n3,2019-01-01,1,",
    ]
    return [
        {"file_id": n, "file_name": "train.csv", "body": b}
        for n, b in enumerate(bodies)
    ]


def generate_tables(seed=7):
    rng = random.Random(seed)
    return {
        "house_sales": house_sales(rng),
        "house_rescrapes": house_rescrapes(rng),
        "house_listings": [
            {"listing_id": n, **(sale(rng) if n else {})} for n in range(60)
        ],
        "price_estimates": price_estimates(rng),
        "demand_history": demand_history(rng),
        "demand_requests": [
            {"request_id": n, **random_series_day(rng, date(2021, 1, 1), 90)}
            for n in range(300)
        ]
        + [
            {
                "request_id": -1,
                "store_id": 99,
                "item_id": 99,
                "sale_date": date(2031, 1, 1),
            }
        ],
        "demand_csvs": demand_csvs(),
    }


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with an extra 10% sampled as duplicates."""
    records = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(records)
    return records
