from fleettrail.sources import stop_pages
from tests.support import DAY, make_df

# Synthetic page with valid but irregular HTML: omitted end tags and a ">" inside an attribute.
MALFORMED_PAGE = """
<H1 id=t>Fleet <b>stop data</b> for 2024-02-29</H1><h1>stop data for 2020-01-01</h1>
<h2 title="a > b">
  Stop events for PDX_TRIP 230000012
<table summary='x > y'><thead>
<tr><th>remark<th>direction<th><th>route_number<th>direction<th>service_key
<tbody>
<tr><td>&amp;lt;raw &lt;b&gt;<td title="1 > 0">1<td>nameless<td>15.0<td>0<td> W&#33; <td>spill
<tr><td><td>2147483648
</table>
<h2>Garage move</h2><table><tr><td>route_number</td></tr><tr><td>+7</td></tr></table>
"""


def test_parses_irregular_html(spark):
    pages = stop_pages.audit_pages(
        make_df(spark, {"body": "string"}, [(MALFORMED_PAGE,)])
    )
    rows = stop_pages.extract_page_rows(pages).orderBy("table_no", "row_no")
    assert rows.select(
        "page_date",
        "trip_id",
        "route_number",
        "direction",
        "service_key",
        "extra_cells",
    ).collect() == [
        (DAY, "230000012", None, 1, "W&#33;", ["remark=&lt;raw <b>", "direction=0"]),
        (DAY, "230000012", None, None, None, []),
        (DAY, "Garage move", 7, None, None, []),
    ]
