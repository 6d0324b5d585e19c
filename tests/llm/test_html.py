from lendspark.llm.html import main_text, main_texts

LONG = "word " * 40


def test_article_without_everything_around_it():
    page = f"""<!DOCTYPE html><html><head><title>No title</title><style>p {{}}</style><script>var t = "</p>";</script></head>
    <body><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- hidden <p>note</p> -->
    <div class="ad">Buy this {LONG}</div><div class="cookie-notice"><p>We use {LONG}</p></div>
    <article><h1>A&nbsp;title &amp; more</h1><p>First<br>line <b>bo</b>ld
    text.<p>Yes.</p><form><input name=q><button>Go</button></form><aside>Also {LONG}</aside><p>Last &lt;b&gt; &copy word.</article>
    <section id="comments"><article class="comment"><p>Great {LONG}</p></article></section>
    <footer>&copy; Site</footer></body></html>"""
    assert main_text(page) == "A title & more First line bold text. Yes. Last <b> © word."


def test_page_without_an_article_keeps_the_largest_stretch():
    page = f"<div>Login</div><nav>Menu</nav><div><p>{LONG}</p><p>Short.</p><p>{LONG}</p></div><footer>End</footer><p>Small print</p>"
    assert main_text(page) == f"{LONG}Short. {LONG}".strip()


def test_headings_and_sections_stay_whatever_they_are_called():
    page = f"""<article><h2 id="search-methods">Search</h2><section id="related-work"><p>{LONG}</p></section>
    <p class="notice-board">Board</p><section class="related"><p>Read on</p></section><section id="comments">Great!</section></article>"""
    assert main_text(page) == f"Search {LONG}Board"


def test_short_text_behind_an_advert_stays():
    page = f"<div>Login</div><nav>Menu</nav><div><p>{LONG}</p><div class='ad'>Buy</div><p>The end.</p><ul><li>One</ul></div><footer>x</footer><div>Imprint</div>"
    assert main_text(page) == f"{LONG}The end. One"
    assert main_text(f"<p>{LONG}</p><div class='ad'>Buy</div><p>The end.</p><footer>x</footer><div>Imprint</div>") == f"{LONG}The end."


def test_formulas_are_text():
    assert main_text("<article><p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds.</p></article>") == "So x=2 holds."


def test_broken_markup():
    assert main_text('<div class="ad">open ad <article><p>Text</p>') == "Text"
    assert main_text("<article><p>a < b and c > d</p><p>cut off <b") == "a < b and c > d cut off"
    assert main_text("just text") == "just text"
    assert main_text("<article><script>never closed <p>x") == ""


def test_every_page_has_a_row(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>é😀</p>"), (3, "u", "<p>é😀</p>"), (None, "u", "<article>" + "<p>x</p>" * 20000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 as text", "2 as n_chars")
    found = sorted(((r.page_id or 0, r.text, r.n_chars) for r in main_texts(pages).collect()))
    assert found == [(0, ("x " * 20000).strip(), 39999), (1, "", 0), (2, "", 0), (3, "é😀", 2), (3, "é😀", 2)]
    assert main_texts(pages.limit(0)).count() == 0
