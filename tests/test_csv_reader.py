"""Reading comma-separated input files.  Every row written here is made up for the tests."""

from __future__ import annotations

import pytest

from shelfline.schemas import PRODUCT_TYPES, SALES_TYPES
from shelfline.sources.csv_files import read_csv, write_csv


def write(path, text: str) -> str:
    path.write_bytes(text.encode("utf-8"))
    return str(path)


def test_quotes_crlf_and_missing_tokens(spark, tmp_path):
    # made-up catalogue rows for the test
    text = (
        'product_id,product_name,category,price,note\r\n'
        'P1,"Panel 32"" wide",Tech,10.5,x\r\n'
        "P2,Tea's tin,NA,,y\r\n"
        'P3,"Comma, inside",Food,N/A,\r\n'
        'P4,  spaced  ,Food,0.125,z\r\n'
    )
    df = read_csv(spark, write(tmp_path / "p.csv", text), PRODUCT_TYPES)
    assert df.columns == ["product_id", "product_name", "category", "price", "note"]
    got = {r.product_id: tuple(r) for r in df.collect()}
    assert got["P1"] == ("P1", 'Panel 32" wide', "Tech", 10.5, "x")
    assert got["P2"] == ("P2", "Tea's tin", None, None, "y")
    assert got["P3"] == ("P3", "Comma, inside", "Food", None, None)
    assert got["P4"] == ("P4", "  spaced  ", "Food", 0.125, "z")


def test_columns_bind_by_name(spark, tmp_path):
    text = "price,category,product_name,product_id\n1.5,Food,Tin,P9\n"
    (r,) = read_csv(spark, write(tmp_path / "q.csv", text), PRODUCT_TYPES).collect()
    assert tuple(r) == ("P9", "Tin", "Food", 1.5)


def test_missing_required_column_fails(spark, tmp_path):
    with pytest.raises(ValueError, match="price"):
        read_csv(spark, write(tmp_path / "r.csv", "product_id,product_name,category\nP1,a,b\n"), PRODUCT_TYPES)


@pytest.mark.parametrize("text", ["twelve", "12d", "0x1p3", "1f", "1,5"])
def test_non_numeric_text_in_a_number_column_fails(spark, tmp_path, text):
    df = read_csv(spark, write(tmp_path / "s.csv", f'product_id,product_name,category,price\nP1,a,b,"{text}"\n'), PRODUCT_TYPES)
    with pytest.raises(Exception, match="no number"):
        df.collect()


def test_decimal_numbers_are_read(spark, tmp_path):
    text = "product_id,product_name,category,price\nP1,a,b,12\nP2,a,b,-0.5\nP3,a,b,1.5E3\nP4,a,b,.25\nP5,a,b,NA\n"
    got = [r.price for r in read_csv(spark, write(tmp_path / "n.csv", text), PRODUCT_TYPES).orderBy("product_id").collect()]
    assert got == [12.0, -0.5, 1500.0, 0.25, None]


def test_round_trip_of_the_feed(spark, small_dir, tmp_path):
    feed = spark.read.parquet(f"{small_dir}/sales_feed.parquet")
    write_csv(feed, str(tmp_path / "feed"))
    back = read_csv(spark, str(tmp_path / "feed"), SALES_TYPES)
    assert back.count() == feed.count()
    assert back.where("received_at is null").count() == 0
    assert back.exceptAll(feed.na.replace("", None)).where("quantity is not null and amount is not null").count() == 0


def test_short_rows_are_padded_and_long_rows_fail(spark, tmp_path):
    text = "product_id,product_name,category,price\nP1,a\nP2,b,c,1.0\n"
    rows = {r.product_id: tuple(r) for r in read_csv(spark, write(tmp_path / "t.csv", text), PRODUCT_TYPES).collect()}
    assert rows == {"P1": ("P1", "a", None, None), "P2": ("P2", "b", "c", 1.0)}
    long_rows = "product_id,product_name,category,price\nP1,a,b,1.0\nP2,b,c,1.0,extra\n"
    with pytest.raises(Exception, match="more fields than its header"):
        read_csv(spark, write(tmp_path / "u.csv", long_rows), PRODUCT_TYPES).collect()


def test_unusable_inputs_raise_typed_errors(spark, tmp_path):
    from shelfline.sources.errors import InputEmpty, InputMalformed, InputMissing

    with pytest.raises(InputMissing):
        read_csv(spark, str(tmp_path / "nowhere.csv"), PRODUCT_TYPES)
    with pytest.raises(InputEmpty):
        read_csv(spark, write(tmp_path / "empty.csv", ""), PRODUCT_TYPES)
    with pytest.raises(InputMalformed):
        read_csv(spark, write(tmp_path / "few.csv", "product_id\nP1\n"), PRODUCT_TYPES)


def test_star_from_csv_files(spark, tmp_path):
    from shelfline.operators import enrich
    from shelfline.sources.tables import InputPaths, load_star
    from tests.fixtures import EDGE_STORES

    # made-up master lists and sales for the test
    sales = write(tmp_path / "s.csv", "sale_id,store_id,product_id,quantity,sale_date,amount,received_at\r\n"
                  "t1,A,X,2.0,2025-03-01,21,2025-03-02 10:00:00\r\n"
                  "t2,,N,NA,2025-03-01,5,2025-03-02 10:00:00\r\n")
    stores = write(tmp_path / "st.csv", "store_id,store_name,city,region\n" + "\n".join(
        ",".join("" if v is None else v for v in r) for r in EDGE_STORES) + "\n")
    products = write(tmp_path / "p.csv", 'product_id,product_name,category,price\nX,"Panel 32"" wide",Tech,10.5\nN,No price,Misc,\n')
    star = load_star(spark, InputPaths(sales=sales, stores=stores, products=products), "csv")
    wide = {r.sale_id: r for r in enrich.build_fact(star.sales, star.stores, star.products).collect()}
    assert wide["t1"].total_revenue == 21.0 and wide["t1"].product_name == 'Panel 32" wide'
    assert wide["t2"].store_name == "Ghost" and wide["t2"].quantity == 0


def test_check_csv_inputs(spark, tmp_path):
    from shelfline.sources.csv_files import check_csv_inputs

    good = write(tmp_path / "good.csv", "product_id,product_name,category,price\nP1,a,b,1.0\nP2,c\n")
    bad = write(tmp_path / "bad.csv", "product_id,product_name,category,price\nP1,a,b,1.0,x\nP2,a,b,1.0\n")
    empty = write(tmp_path / "none.csv", "")
    got = {
        r.source: tuple(r)[1:]
        for r in check_csv_inputs(
            spark,
            {
                "good": (good, PRODUCT_TYPES),
                "bad": (bad, PRODUCT_TYPES),
                "empty": (empty, PRODUCT_TYPES),
                "missing": (str(tmp_path / "nowhere.csv"), PRODUCT_TYPES),
                "wrong": (good, {"sale_id": "string"}),
            },
        ).collect()
    }
    assert got == {
        "good": ("ok", 2, 0),
        "bad": ("malformed", 2, 1),
        "empty": ("empty", 0, 0),
        "missing": ("missing", None, None),
        "wrong": ("malformed", None, None),
    }
