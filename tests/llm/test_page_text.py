"""Main text of made-up pages: site templates, furniture and broken markup."""

import pytest

from tallyard.llm.page_text import extract_articles, main_text, parse

SCHEMA = "page_id long, url string, html string, template string, host string"


def test_recurring_subtrees_go_and_prose_stays(spark):
    def page(i, site="a.example"):
        return (i, f"https://{site}/{i}", "<body><div><span>Site</span> of the year</div>"
                f"<div><p>Story {i} &amp; more.</p><p>Shared line.</p></div><div>All rights</div></body>", "x", "y")
    rows = [page(i) for i in range(20)] + [page(99, "b.example")]
    rows += [(100, None, None, None, None), (101, "no url", "", None, None), (102, None, "just words", None, None)]
    rows += [rows[0]]
    found = {r.page_id: r for r in extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[3].text == "Story 3 & more." or found[3].text == "Story 3 & more. Shared line."
    assert "Site" in found[99].text and "rights" in found[99].text  # one page of a host shows no template
    assert (found[100].text, found[101].text, found[102].text) == ("", "", "just words")
    assert all(r.n_chars == len(r.text) for r in found.values())
    assert extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_copies_of_an_article_are_no_template(spark):
    rows = [(i, "https://c.example/x", "<article><div><p>One story.</p></div></article><nav>Menu</nav>", "", "")
            for i in range(50)]
    assert {r.text for r in extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()} == {"One story."}


def test_a_notice_on_few_pages_of_a_large_host_goes(spark):
    rows = [(i, f"https://d.example/{i}", f"<article><p>Story {i} of this made-up site.</p>"
             + f"<div>Notice {i // 6}</div>" * (i < 12) + "</article>", "", "") for i in range(200)]
    found = extract_articles(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.text for r in found} == {f"Story {i} of this made-up site." for i in range(200)}


def test_headings_that_articles_share_stay():
    page = "<div><h2>Introduction</h2><p>Story {}.</p></div><div><h2>Popular</h2><a>x</a></div>"
    _, elements = parse(page.format(1))
    template = {e.digest for e in elements} & {e.digest for e in parse(page.format(2))[1]}
    assert main_text(page.format(1), template) == "Introduction Story 1."


@pytest.mark.parametrize("html, text", [
    ("<div><p>The whole story</p></div><aside><article>teaser</article></aside>", "The whole story"),
    ('<main class="content with-sidebar"><article>story</article></main>', "story"),
    ("<div class='page has-menu'><div class=menu>no</div><p>The story</p></div>", "The story"),
    ("<div>The long story of the page</div><article>teaser</article>", "The long story of the page teaser")])
def test_tags_and_names_never_cost_the_story(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    ("<header>Top</header><article><header><h1>T</h1></header><p>a<b>b</b>c<br>d<p>e</article>", "T abc d e"),
    ("<main><p>x</p><aside>no</aside><div class='ad'>no</div><section id=comments>no</section></main>", "x"),
    ("<article><p>1 &lt; 2&nbsp;&copy;</p><script>var t='</p>'</script><!-- <p>no</p> --></article>", "1 < 2 ©"),
    ("<form>no</form><p title='a > b'>yes</p><style>p{}", "yes"),
    ("<div class=menu><article>in</article></div>", "in"),
    ("</div></p>a < b", "a < b"), ("<article></article>rest", "rest")])
def test_markup(html, text):
    assert main_text(html) == text


def test_hostile_markup_takes_linear_time():
    for part in ('<a "', "<div>", "<", "<p>x", "<!--", "</div>", "<article>"):
        main_text(part * 20_000)


@pytest.mark.parametrize("around", ["<section class='comments'>{}</section>", "<footer>{}</footer>",
                                    "<form>{}</form>", "<div class='site-footer dark'>{}</div>"])
def test_comments_and_footers_go_however_long_they_are(around):
    page = "<body><article><p>A short story.</p>" + around.format("<p>made-up words of a reader</p>" * 30)
    assert main_text(page + "</article></body>") == "A short story."
    assert main_text(page.replace("<article>", "<div>") + "</div></body>") == "A short story."
