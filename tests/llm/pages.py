"""Synthetic web pages, written and labelled by hand. Each main-content block is delimited by ⟦ and ⟧."""

import html
import re

A = "The council met on Tuesday and agreed to rebuild the old stone bridge before the winter floods return."
B = "Engineers expect the work to take nine months, during which a ferry will carry people across the river."
C = "Shop owners on both banks have asked for help, and the mayor has promised them an answer by the spring."
COMMENT_TEXT = (
    "I have lived here for forty years and nobody ever asked me what I think about any of this, so here it is. "
    * 4
)
MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
COMMENTS_HTML = f'<div class="comment"><b>Reader</b><p>{COMMENT_TEXT}</p></div>' * 3
BODY = f"<p>⟦{A}⟧</p><p>⟦{B}⟧</p>"

ADVERSARIAL_PAGES = {
    "one paragraph in a wrapper named for its sidebar": f"""
        <div class="site has-sidebar"><nav>{MENU}</nav><article><h1>⟦Bridge⟧</h1><p>⟦{A}⟧</p></article></div>""",
    "a second-level title in such a wrapper": f"""
        <div class="site has-sidebar"><article><h2>⟦Bridge news⟧</h2>{BODY}</article>
        <div class="sidebar"><p>{COMMENT_TEXT}</p></div></div><footer>© The Paper</footer>""",
    "a form around the page": f"""
        <form action="/x"><nav>{MENU}</nav><article><h2>⟦Bridge news⟧</h2>{BODY}</article></form>""",
    "such a form below the title": f"""
        <h1>⟦The bridge will stay⟧</h1><form><article><h2>⟦Bridge news⟧</h2>{BODY}</article></form>""",
    "a category that sounds like furniture": f"""
        <article class="post category-social"><h1>⟦Bridge news⟧</h1>{BODY}</article>
        <section class="comments">{COMMENTS_HTML}</section>""",
    "sections named for their subject": f"""
        <article><h1>⟦Guide⟧</h1><p>⟦{A}⟧</p><section id="side-effects"><h2>⟦Side effects⟧</h2><p>⟦{B}⟧</p></section>
        <section id="binary-search"><h2>⟦Binary search⟧</h2><p>⟦{C}⟧</p></section></article>""",
    "such a section without a heading": f"""
        <article><h1>⟦Guide⟧</h1>{BODY}<section id="side-effects"><p>⟦{C}⟧</p></section></article>""",
    "inline adverts and hidden text": f"""
        <article><h1>⟦Bridge news⟧</h1><p>⟦{A} ⟪<span class="ad">Buy <span>cheap</span> shoes now</span>⟫ {B}⟧</p>
        <ins class="advert">Sponsored: the best mattress of the year</ins>
        <p>⟦{C}⟪<span hidden>tracking words</span>⟫⟧</p></article>""",
    "an advert that is a link around blocks": f"""
        <article><h1>⟦Bridge news⟧</h1>{BODY}<amp-ad class="ad"><p>{COMMENT_TEXT}</p></amp-ad><img class="ad"><p>⟦{C}⟧</p>""",
    "a long thread under a name of the site's own": f"""
        <article><h1>⟦Bridge news⟧</h1>{BODY}</article><div class="tp-comments">{COMMENTS_HTML * 100}</div>""",
    "adverts under names of the site's own": f"""
        <article><h1>⟦Bridge news⟧</h1><p>⟦{A} ⟪<span class="tp-advert">Buy now.</span>⟫⟧</p>
        <div class="google-ad">Buy this thing now, please.</div><p id="legal-note">⟦{B}⟧</p></article>""",
    "a manual that is all sections": f"""
        <header><h1>Manual</h1></header><div role="main"><h2>⟦Streams⟧</h2><section><h3>⟦Reading⟧</h3>{BODY}</section>
        <section><h3>⟦Writing⟧</h3><ul><li>⟦<a href="/t">data</a> is what to write⟧</ul><p>⟦{C}⟧</p></section></div>""",
    "highlighted code": f"""
        <article><h1>⟦Loops⟧</h1><p>⟦{A}⟧</p><pre>⟦x += 1 <span class="token comment"># count it</span>⟧</pre>
        <p>⟦Try a <em class="search-term">bridge</em> next time.⟧</p></article>""",
}

OTHER_PAGES = {
    "blog theme": f"""
        <body class="single has-header-image"><div id="page" class="site"><header id="masthead"><p class="site-title">
        <a href="/">My blog</a></p><nav id="site-navigation">{MENU}</nav></header>
        <div id="content" class="site-content">
        <main id="main"><article class="post tag-login"><header class="entry-header"><h1>⟦A new bridge⟧</h1></header>
        <div class="entry-content">{BODY}
        <div class="sharedaddy sd-sharing-enabled"><h3>Share this:</h3>{MENU}</div></div>
        <footer class="entry-footer">Posted in <a href="/t">Town</a></footer></article>
        <div id="comments" class="comments-area"><h2>3 replies</h2>{COMMENTS_HTML}</div></main>
        <aside id="secondary"><section class="widget"><h2>About me</h2><p>{COMMENT_TEXT}</p></section></aside></div></div>""",
    "newspaper with prefixed names": f"""
        <div class="tp-cookie-banner">We use cookies to make this site work and to measure how you use it.</div>
        <div class="tp-nav">{MENU}</div><div class="tp-story"><h1>⟦Council agrees on bridge⟧</h1><p>⟦{A}⟧</p>
        <div class="tp-ad">Advertisement</div><p>⟦{B}⟧</p><p>⟦{C}⟧</p></div><div class="tp-comments">{COMMENTS_HTML}</div>""",
    "documentation": f"""
        <div class="wy-grid-for-nav"><nav class="wy-nav-side">{MENU}</nav><section class="wy-nav-content-wrap">
        <div role="navigation">{MENU}</div><div role="main"><section id="login-flow"><h1>⟦Login flow⟧</h1><p>⟦{A}⟧</p>
        <section id="cookie-lifetime"><h2>⟦Cookie lifetime⟧</h2><p>⟦{B}⟧</p><ul><li>⟦One hour by default</li>⟧
        <li>⟦One year at most⟧</li></ul></section></section></div>
        <footer>Built with a theme.</footer></section></div>""",
    "encyclopaedia": f"""
        <div id="head">{MENU}</div><div id="content"><h1>⟦Stone bridge⟧</h1><div id="bodyContent">
        <p>⟦A <a href="/b">bridge</a> of <a href="/s">stone</a> is among the oldest ways to cross a river.⟧</p>
        <h2><span id="Legal_status">⟦Legal status⟧</span></h2><p>⟦{B}⟧</p></div></div><div id="footer">{MENU}</div>""",
    "recipe": f"""
        <header>{MENU}</header><main><h1>⟦Pea soup⟧</h1><p>⟦{A}⟧</p><h2>⟦You need⟧</h2>
        <ul><li>⟦500 g peas⟧<li>⟦1 onion⟧<li>⟦Salt⟧</ul><div class="newsletter-signup"><p>{COMMENT_TEXT}</p></div>
        <h2>⟦Method⟧</h2><ol><li>⟦{B}⟧<li>⟦{C}⟧</ol></main>""",
    "teasers that are articles too": f"""
        <article><h1>⟦Bridge news⟧</h1>{BODY}</article><div class="related-posts">
        <article><h3><a href="/1">Ferry</a></h3><p>{COMMENT_TEXT}</p></article></div>""",
    "utility classes": f"""
        <div class="flex flex-col"><div class="flex gap-4">{MENU}</div><div class="mx-auto max-w-2xl">
        <h1 class="text-3xl">⟦Bridge news⟧</h1>{BODY}<p class="text-lg">⟦{C}⟧</p></div>
        <div class="text-sm"><a href="/p">Privacy</a> <a href="/t">Terms</a></div></div>""",
    "results table": f"""
        <nav>{MENU}</nav><article><h1>⟦Results⟧</h1><p>⟦{A}⟧</p><table><thead class="table-head"><tr><th>⟦Party⟧
        <th>⟦Seats⟧</thead><tr><td>⟦Green⟧<td>⟦7⟧</table><figure><img src=a><figcaption>⟦The old bridge⟧</figcaption>
        </figure></article>""",
    "paywall and dialog": f"""
        <div role="dialog"><h1>Welcome back</h1><p>{COMMENT_TEXT}</p></div><article class="story no-ads"><h1>⟦Bridge news⟧</h1>
        {BODY}<div class="paywall"><p>Subscribe today to keep reading all of our journalism.</p></div></article>""",
    "comments inside the article": f"""
        <article><h1>⟦Bridge news⟧</h1>{BODY}<section id="comments"><h2>Comments</h2>{COMMENTS_HTML}</section>
        <form><p>Leave a reply. Your address will not be published.</p></form></article>""",
    "line breaks for paragraphs": f"""
        <table><tr><td class="menu">{MENU}<td><h2>⟦Our club⟧</h2>⟦{A} <br> {B} <br> {C}⟧</table>""",
    "the site's name as the only first-level title": f"""
        <table><tr><td><h1>The Toolkit</h1><h2>Manual</h2></table><table><tr><td>{MENU}<td>{BODY}
        <ul><li><p>⟦{C}⟧</p><pre>⟦make install⟧</pre></ul></table>""",
    "a very short notice": f"""
        <header>{MENU}</header><article><h1>⟦Closed today⟧</h1><p>⟦See you on Monday.⟧</p></article>
        <aside><p>{COMMENT_TEXT}</p></aside>""",
}


def parse_labelled_page(page: str) -> tuple[str, str]:
    """Return a page's HTML and its expected main text, which excludes spans between ⟪ and ⟫."""
    blocks = (
        re.sub("⟪.*?⟫|<[^>]*>", "", block)
        for block in re.findall("⟦(.*?)⟧", page, re.S)
    )
    return re.sub("[⟦⟧⟪⟫]", "", page), "\n\n".join(
        " ".join(html.unescape(block).split()) for block in blocks
    )
