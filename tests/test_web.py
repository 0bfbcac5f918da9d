"""Test the web reports against a pure-Python reference implementation, on the supplied archive and a corrupted one."""

import json
import math
import re
from collections import defaultdict
from datetime import UTC, datetime
from itertools import count
from statistics import fmean
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from tablewright.plans.web import queries
from tests.html_tree import Node, parse
from tests.support import assert_rows, write_tables

CARS_URL = "https://cars.example"
SEARCH_URL = f"{CARS_URL}/listing?brand=b&model=m&versions=life&regions=R1"
QUOTES_URL = "https://quotes.example/stocks/"


def build_repos_url(login, page):
    return f"https://api.code.example/users/{login}/repos?page={page}&per_page=100"


def digits(text, ignoring=r"\s"):
    cleaned = re.sub(ignoring, "", text or "")
    return int(cleaned) if re.fullmatch("[0-9]{1,9}", cleaned) else None


def get_first_word(text):
    return (text or "").strip().split(" ")[0] or None


def clean_text(text):
    return text and text.replace("\xa0", " ").strip()


class Archive:
    """Reference implementation that computes each report's expected rows in a method of the same name."""

    def __init__(self, data_dir):
        self.data_dir = data_dir
        responses = pq.read_table(f"{data_dir}/web_responses.parquet").to_pylist()
        responses.sort(
            key=lambda response: (response["fetched_at"], response["fetch_id"])
        )
        self.latest = {
            response["url"]: response
            for response in responses
            if response["http_status"] == 200
        }

    def body(self, url):
        return self.latest.get(url, {}).get("body")

    def pages(self, pattern):
        return [
            (url, match, parse(self.body(url)))
            for url in self.latest
            if (match := re.fullmatch(pattern, url))
        ]

    def quote_snapshot(self):
        for url, match, page in self.pages(QUOTES_URL + "([^/?]+)"):
            nodes = [
                page.one("div.sectionQuoteDetail").one("span", 2),
                page.one("div.sectionQuoteDetail", 2).one("span.valueContentPercent"),
                page.one("table").one("tr.stripe").one("td.data", 2),
            ]
            for label, n_cells in (("% Shares Owned:", 1), ("Dividend Yield", 3)):
                cell = next(
                    (cell for cell in page.all("td") if cell.text.strip() == label),
                    None,
                )
                row = (
                    [child for child in cell.parent.children if isinstance(child, Node)]
                    if cell
                    else [cell]
                )
                nodes += (row[row.index(cell) + 1 :] + [Node()] * n_cells)[:n_cells]
            texts = (re.sub(r"[\s,()%]", "", node.text or "") for node in nodes)
            metrics = (
                float(text) if re.fullmatch(r"[+-]?\d+(\.\d+)?", text) else None
                for text in texts
            )
            yield match[1], self.latest[url]["fetched_at"], *metrics

    def repositories(self, login):
        repos = []
        for page in count(1):
            try:
                payload = json.loads(self.body(build_repos_url(login, page)) or "")
            except ValueError:
                payload = None
            if not isinstance(payload, list):
                return repos, False
            repos += payload
            if len(payload) < 100:
                return repos, True

    def rank_developers_by_stars(self):
        table_rows = [
            row
            for _, _, page in self.pages(r"https://code.example/top/\d+")
            for row in page.all("tr")
        ]
        ranking_rows = [
            row
            for row in table_rows
            if any(th.attributes.get("scope") == "row" for th in row.all("th"))
        ]
        developers = []
        for login in {get_first_word(row.one("td").text) for row in ranking_rows} - {
            None
        }:
            repos, is_complete = self.repositories(login)
            star_counts = [
                repo.get("stargazers_count") for repo in repos if isinstance(repo, dict)
            ]
            stars = sum(value for value in star_counts if type(value) is int)
            developers.append(
                (
                    login,
                    len(repos),
                    stars,
                    stars / len(repos) if repos else None,
                    is_complete,
                )
            )
        developers.sort(key=lambda row: (row[3] is None, -(row[3] or 0), row[0]))
        return [(*row, position) for position, row in enumerate(developers, 1)]

    def extract_adverts(self):
        listing_pattern = (
            CARS_URL
            + r"/listing\?brand=(.*)&model=(.*)&versions=(.*)&regions=(\w*)(&page=\d+)?"
        )
        for url, match, page in self.pages(listing_pattern):
            for position, advert in enumerate(
                page.one("div.resultListContainer").all("div.adContainer"), 1
            ):
                link, search_params = advert.one("a"), (
                    value or None for value in match.groups()[:4]
                )
                fields = (
                    link.one(f"div.field{name}").text
                    for name in ("Year", "Mileage", "Price")
                )
                numeric_values = (digits(text, ignoring=r"\s|km|€") for text in fields)
                vendor = get_first_word(link.one("div.typeSellerGaranty").text)
                yield url, position, *search_params, link.attributes.get(
                    "href"
                ) or None, *numeric_values, vendor

    def valuation_stats(self):
        values_by_car = defaultdict(list)
        for _, match, page in self.pages(
            CARS_URL + r"/valuations\?brand=(.*)&model=(.*)&year=(.*)"
        ):
            for href in (
                link.attributes.get("href", "")
                for link in page.one("div.listingResult").all("a")
            ):
                version = next(
                    (name for name in ("intens", "life", "zen") if name in href), None
                )
                value = digits(
                    parse(self.body(f"{CARS_URL}/{href}"))
                    .one("div.boxQuotTitle")
                    .one("span")
                    .text
                )
                if version and value is not None:
                    values_by_car[match[1], match[2], digits(match[3]), version].append(
                        value
                    )
        return [
            (*car, len(values), min(values), max(values), fmean(values))
            for car, values in values_by_car.items()
        ]

    def listings_with_valuation(self):
        ranges = {
            row[:4]: row[5:] for row in self.valuation_stats() if row[2] is not None
        }
        for (
            url,
            position,
            brand,
            model,
            version,
            _,
            href,
            year,
            km,
            price,
            vendor,
        ) in self.extract_adverts():
            if value_range := ranges.get((brand, model, year, version)):
                phone = clean_text(
                    parse(self.body(f"{CARS_URL}{href}"))
                    .one("div.phoneNumberContent")
                    .one("span.bold")
                    .text
                )
                tel = phone and phone[:14]
                yield url, position, href, brand, model, version, year, km, price, vendor, tel, *value_range

    def expand_listing_pages(self):
        for url, _, page in self.pages(CARS_URL + r"/listing\?.*&regions=\w*"):
            n_adverts = digits(
                get_first_word(
                    (page.one("h2.titleNbAds").text or "").replace("\xa0", "")
                ),
                ignoring="",
            )
            for page_number in range(1, math.ceil((n_adverts or 0) / 16) + 1):
                page_url = url if page_number == 1 else f"{url}&page={page_number}"
                yield url, n_adverts, page_number, page_url, page_url in self.latest

    def extract_links(self):
        for url, _, page in self.pages("(?!https://api.code.example/users/).*"):
            hrefs = [
                (link.attributes["href"] or "").strip()
                for link in page.all("a")
                if "href" in link.attributes
            ]
            yield from (
                (url, position, href, urljoin(url, href))
                for position, href in enumerate(hrefs, 1)
            )

    def extract_page_fields(self):
        for record in pq.read_table(f"{self.data_dir}/pages.parquet").to_pylist():
            page = parse(record["html"])
            nodes = page.one("title"), page.one("div.ad"), page.one("nav").one("a", 2)
            title, advert, link = (clean_text(node.text) for node in nodes)
            yield record["page_id"], title, advert, advert and advert.lower()[:14], link


@pytest.fixture(scope="module")
def damaged_dir(spark, tmp_path_factory):
    """Write an archive with truncated, malformed, superseded and missing responses.

    All data, including phone numbers, is synthetic.
    """

    def build_advert_html(href_attr, year, extra_html=""):
        return f"<div class='adContainer'><a {href_attr}><div class='fieldYear'>{year}</div>{extra_html}</a></div>"

    def build_price_html(value):
        return (
            f"<div class='sectionQuoteDetail'><span>x</span><span>{value}</span></div>"
        )

    full_page = json.dumps([{"stargazers_count": 1}] * 100)
    logins = "gap stale junk lone odd none empty Odd".split()
    ranking_html = "".join(
        f"<tr><th scope=row>#</th><td> {name} (A B)</td></tr>" for name in logins
    )
    heading_html = "<h2 class='titleNbAds'> 160&nbsp;017 adverts</h2>"
    adverts = [
        build_advert_html(
            "href='/advert/1.html'",
            2020,
            "<div class='fieldPrice'>9&nbsp;900 &euro;</div>",
        )
        * 2,
        build_advert_html(
            "href='/advert/2.html'",
            " 2020 ",
            "<div class='fieldMileage'>1234567890 km</div>",
        ),
        build_advert_html(
            "", 2020, "<div class='typeSellerGaranty'>\n Private seller</div>"
        ),
        build_advert_html("href=''", "new") + "<div class='adContainer'></div>",
    ]
    valuation_hrefs = ["valuation/zen-life-1.html"] * 2 + [
        "other/life",
        "valuation/life-2.html",
        "valuation/life-3.html",
    ]
    index_html = "<div class='listingResult'><a>x</a>" + "".join(
        f"<a href='{href}'>x</a>" for href in valuation_hrefs
    )
    bodies = [
        (QUOTES_URL + "TIE", build_price_html(1)),
        (
            QUOTES_URL + "TIE",
            build_price_html("2,000.5")
            + "<tr><td> Dividend Yield\n</td><td>1</td><th>--</th></tr><tr><td>9",
        ),
        (QUOTES_URL + "NULL", build_price_html(3)),
        (QUOTES_URL + "NULL", None),
        (QUOTES_URL + "TIE/news", build_price_html(4)),
        ("https://code.example/top/1", ranking_html),
        (
            "https://code.example/top/2",
            "<tr><th scope=row></th><td></td></tr><tr><th scope=row></th><td>gap",
        ),
        *((build_repos_url("gap", page), full_page) for page in (0, 1, 3)),
        *(
            (build_repos_url("stale", page), body)
            for page, body in enumerate([full_page, "[{}]", full_page], 1)
        ),
        (build_repos_url("junk", 1), '[{"stargazers_count": 5}] [1]'),
        (build_repos_url("lone", 1), '{"stargazers_count": 5}'),
        (
            build_repos_url("odd", 1),
            json.dumps(
                [None, 7, *({"stargazers_count": n} for n in (2.5, "9", True, [1], 4))]
            ),
        ),
        (build_repos_url("empty", 1), " [] "),
        (build_repos_url("unlisted", 1), full_page),
        (
            SEARCH_URL,
            f"{heading_html}<div class='resultListContainer'>" + "".join(adverts),
        ),
        (
            f"{SEARCH_URL}&page=2",
            f"<div class='resultListContainer'></div>{adverts[0]}",
        ),
        (
            f"{SEARCH_URL}2",
            "<h2 class='titleNbAds'>0 adverts</h2><a href=' ../x?a=1&amp;b '>x<A HREF>y",
        ),
        (
            f"{CARS_URL}/advert/1.html",
            "<div class='phoneNumberContent'><span class='bold'> 00&nbsp;11 22 33 44 (late)",
        ),
        (
            f"{CARS_URL}/advert/2.html",
            "<div class='phoneNumberContent'><span class='bold'>00 99</span></div>",
        ),
        (f"{CARS_URL}/advert/2.html", "sold"),
        *(
            (f"{CARS_URL}/valuations?brand=b&model=m&year={year}", index_html)
            for year in (2020, "new")
        ),
        (
            f"{CARS_URL}/valuation/zen-life-1.html",
            "<div class='boxQuotTitle'><span>10 000</span></div>",
        ),
        (f"{CARS_URL}/other/life", "<div class='boxQuotTitle'><span>4000"),
        (
            f"{CARS_URL}/valuation/life-2.html",
            "<div class='boxQuotTitle'><span>n/a</span></div>",
        ),
    ]
    noon, earlier, later = (
        datetime(2024, 3, 1, hour, tzinfo=UTC) for hour in (12, 11, 13)
    )
    responses = [(url, noon, 200, body) for url, body in bodies]
    responses += [
        (QUOTES_URL + "TIE", earlier, 200, build_price_html(5)),
        (QUOTES_URL + "TIE", later, 500, build_price_html(6)),
    ]
    unclosed_html = (
        "<TITLE></title><nav><a>1<li><a> É&nbsp;2 </nav><div class='x ad'>ÉTÉ 🎲"
        + "a" * 20
    )
    pages = [(1, "u", None), (2, "u", unclosed_html)]
    responses_with_ids = [
        (fetch_id, *response) for fetch_id, response in enumerate(responses)
    ]
    return write_tables(
        tmp_path_factory.mktemp("damaged"),
        web_responses=responses_with_ids,
        pages=pages,
    )


REPORTS = [
    queries.quote_snapshot,
    queries.rank_developers_by_stars,
    queries.extract_adverts,
    queries.valuation_stats,
    queries.listings_with_valuation,
    queries.expand_listing_pages,
    queries.extract_links,
    queries.extract_page_fields,
]


@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_on_supplied_archive(spark, medium_dir, report):
    assert_rows(
        report(spark, medium_dir), getattr(Archive(medium_dir), report.__name__)()
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("report", REPORTS)
def test_report_matches_reference_on_corrupted_archive(spark, damaged_dir, report):
    expected = list(getattr(Archive(damaged_dir), report.__name__)())
    assert expected
    assert_rows(report(spark, damaged_dir), expected)


@pytest.mark.parametrize("report", REPORTS)
def test_report_returns_no_rows_on_empty_archive(spark, empty_dir, report):
    assert report(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("companies", "tickers"),
    [("TIE", {"TIE"}), (["NULL", "TIE", "?"], {"NULL", "TIE"}), ([], set())],
)
def test_quote_snapshot_filters_by_company(spark, damaged_dir, companies, tickers):
    assert {
        row.ticker
        for row in queries.quote_snapshot(spark, damaged_dir, companies).collect()
    } == tickers


def test_ranking_requires_valid_json_arrays_and_counts_stars_only_from_objects(
    spark, tmp_path
):
    # Synthetic malformed and adversarial payloads.
    five_stars_json = '[{"stargazers_count":5}]'
    max_int64 = 2**63 - 1
    cases = {
        "extra": (five_stars_json + ',"x":1', (0, 0, None, False)),
        "closing": (five_stars_json + ',"closed":true} junk', (0, 0, None, False)),
        "twice": (f"{five_stars_json},{five_stars_json}", (0, 0, None, False)),
        "early": (five_stars_json + ',["x"]] junk', (0, 0, None, False)),
        "quoted": (
            json.dumps(['{"stargazers_count": 7}', "{'stargazers_count': 7}"]),
            (2, 0, 0.0, True),
        ),
        "escapes": (
            json.dumps(
                [{"name": 'a"\\', "stargazers_count": 3}, json.loads(five_stars_json)]
            ),
            (2, 3, 1.5, True),
        ),
        "huge": (
            json.dumps([{"stargazers_count": n} for n in (max_int64, 1)]),
            (2, None, 2.0**62, True),
        ),
    }
    bodies = {build_repos_url(login, 1): body for login, (body, _) in cases.items()}
    bodies["https://code.example/top/1"] = "".join(
        f"<tr><th scope=row></th><td>{login}</td></tr>" for login in cases
    )
    noon = datetime(2024, 3, 1, 12, tzinfo=UTC)
    responses = [
        (fetch_id, url, noon, 200, body)
        for fetch_id, (url, body) in enumerate(bodies.items())
    ]
    ranked_df = queries.rank_developers_by_stars(
        spark, write_tables(tmp_path, web_responses=responses)
    )
    assert_rows(
        ranked_df.drop("position"),
        [(login, *expected) for login, (_, expected) in cases.items()],
    )
