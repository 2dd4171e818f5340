import time

from pluvia.llm.html_text import extract_text, main_text

# Pages in this file are made up for the tests.
PROSE = "This is the story of a small town and the people who lived in it for a very long time, as it was told to me."


def test_marked_article_is_kept_whole():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="has-sidebar">
    <header>Site</header><nav><ul><li><a href="/">Home</a></li></ul></nav><!-- <p>no</p> --><div class="ad">Buy &amp; save</div>
    <article><header><h1>A  title</h1></header><p><b>Un&amp;closed&nbsp;text<br>next<p>Word.</p><p>{PROSE}</p><p><a href="x>y">A link</a></p>
    <form>Search<input></form><aside>Note</aside><div id="comments"><article>{PROSE}</article></div>a &lt; b &#8364; 1 < 2</article>
    <div class='sidebar'>{PROSE}</div><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"A title\nUn&closed text next\nWord.\n{PROSE}\nA link\na < b € 1 < 2"


def test_unmarked_page_goes_by_its_blocks():
    links = "".join(f'<li><a href="/{i}">Some page {i}</a></li>' for i in range(5))
    page = f"<body><ul>{links}</ul><div>Menu</div><div>A heading</div><div>{PROSE}</div><p>Yes.</p><p>{PROSE}</p><ul>{links}</ul></body>"
    assert main_text(page) == f"A heading\n{PROSE}\nYes.\n{PROSE}"


def test_a_wrapper_around_the_page_is_no_aside():
    inner = f'<nav><a href="/">Home</a></nav><article><p>{PROSE}</p></article><div class="comments"><article>Me too</article></div>'
    for start, end in (("<form>", "</form>"), ('<div class="page nav-open">', "</div>"), ('<div id="share"><main>', "</main></div>")):
        assert main_text(f"<body>{start}{inner}{end}</body>") == PROSE
    assert main_text(f"<body><form><div>{PROSE}</div></form></body>") == PROSE
    comments = f"<div id='comments'>{f'<article>{PROSE}</article>' * 5}</div>"
    assert main_text(f"<body><h1>Title</h1><div>{PROSE}</div>{comments}</body>") == f"Title\n{PROSE}"


def test_links_and_adverts_inside_an_article_are_out():
    links = "".join(f'<li><a href="/{i}">Some page {i}</a></li>' for i in range(5))
    advert = '<p><a href="/buy">Save fifty percent today on shoes, hats, coats, gloves</a></p>'
    page = f"""<article><h1><a href="/this">A title of eight words that links here</a></h1><p>{PROSE}</p><ul>{links}</ul><p>Sponsored</p>{advert}
    <p>Yes.</p><p>{PROSE}</p><p><a href="/x">A link</a></p></article>"""
    assert main_text(page) == f"A title of eight words that links here\n{PROSE}\nYes.\n{PROSE}\nA link"


def test_odd_pages(spark):
    pages = {None: "", "": "", "<p": "", "<article><p>cut &am": "cut &am", "plain": "plain", "<article><p>x</p><foot": "x",
             "<article>" + "<p>w</p>" * 30_000: "\n".join("w" * 30_000), "</p></article>": ""}
    df = spark.createDataFrame([(i, p, "old") for i, p in enumerate(pages)], "page_id long, html string, text string")
    assert [r["text"] for r in sorted(extract_text(df).collect())] == list(pages.values())
    assert extract_text(df.limit(0)).count() == 0


def test_elements_end_where_html_ends_them():
    assert main_text(f'<article><p class="ad">Buy now<p>{PROSE}<p>{PROSE}</article>') == f"{PROSE}\n{PROSE}"
    cells = f'<table><tr><td class="menu">Home<td>{PROSE}<tr class="ad"><td>Buy<tr><td>{PROSE}</table>'
    items = f'<ul><li class="share"><b>Send<li>{PROSE}<ul><li class="ad"><div>Buy</ul><li>{PROSE}</ul>'
    terms = f'<dl><dt class="ad">Buy<dd>{PROSE}</dl>'
    assert main_text(f"<article>{cells}{items}{terms}</article>") == "\n".join([PROSE] * 5)


def test_running_text_in_any_language():
    russian = "Каждое утро старый смотритель записывал уровень воды, силу ветра и количество осадков, а вечером читал внукам вслух свои заметки о погоде прошлых лет."
    japanese = "毎朝、観測所の職員は雨量計の水を量り、風の強さと気温を帳面に書きとめ、夕方になると昔の記録と見比べながら、翌日の天気について静かに考えていた。" * 3
    links = "".join(f'<li><a href="/{i}">Страница {i}</a></li>' for i in range(5))
    keywords = " ".join(f"термин{i}" for i in range(30))
    assert main_text(f"<body><ul>{links}</ul><div>{russian}</div><p>{japanese}</p><ul>{links}</ul><div>{keywords}</div></body>") == f"{russian}\n{japanese}"


def test_unclosed_elements_take_time_in_proportion():
    for piece in ("<p>w", "<b>w", "<li>w", "<div>w", "<b>w<h2>x</h2>"):
        start = time.perf_counter()
        main_text("<article>" + piece * 100_000)
        assert time.perf_counter() - start < 20
