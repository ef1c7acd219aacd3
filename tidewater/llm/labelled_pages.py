"""Pages made up to teach the extractor which elements hold an article's text.

A class of ``+`` marks an element whose content is article text, ``-`` one
whose content is not; what lies inside follows unless marked itself. Outside
of marks, nothing is article text. LONG, LINE and NAME stand for a paragraph,
a sentence and a few words.
"""

LONG = ("The old harbour wall was rebuilt after the storm, and most of the boats came back in "
        "spring. People who had left the town returned, opened their shops again, and met on the "
        "quay in the evening to talk about the season. ") * 2
LINE = "Early in the morning the first ferry leaves for the island."
NAME = "Harbour news"

_PAGES = [
    """<header><a href=/>NAME</a><nav><ul><li><a href=/a>NAME</a></li><li><a href=/b>NAME</a></li>
    <li><a href=/c>NAME</a></li></ul></nav></header><main class="+"><article><h1>LINE</h1><p>LONG</p>
    <p>LINE</p><h2>NAME</h2><p>LONG</p></article></main><aside class="sidebar"><h3>NAME</h3><ul>
    <li><a href=/d>LINE</a></li><li><a href=/e>LINE</a></li></ul></aside><footer><p>NAME</p>
    <a href=/f>NAME</a></footer>""",
    """<nav><ul><li><a href=/1>NAME</a></li><li><a href=/2>NAME</a></li></ul></nav>
    <div class="ad">LINE</div><article class="+"><h1>LINE</h1><p><b>LINE</b><br></p><p>LONG</p><p>LONG</p>
    <p>NAME</p></article><footer>LINE</footer>""",
    """<div id="cookie-notice" class="notice"><p>LINE</p><button>NAME</button></div><div id="menu">
    <a href=/1>NAME</a> <a href=/2>NAME</a></div><div id="content"><div class="post +"><h1>LINE</h1>
    <p>LONG</p><ul><li>LINE</li><li>LINE</li></ul><p>LONG</p></div><div id="comments">
    <h3>NAME</h3><div class="comment"><b>NAME</b><p>LINE</p></div><div class="comment"><b>NAME</b>
    <p>LONG</p></div></div></div><div id="footer"><p>LINE</p></div>""",
    """<div class="top-bar"><a href=/>NAME</a></div><div class="breadcrumb"><a href=/1>NAME</a></div>
    <article class="+"><header><h1>LINE</h1></header><div class="entry-content"><p>LONG</p>
    <div class="advert -"><p>LINE</p></div><blockquote><p>LINE</p></blockquote><p>LONG</p>
    <aside class="related -"><h4>NAME</h4><a href=/3>LINE</a></aside><p>LONG</p></div>
    <div class="share -"><a href=/x>NAME</a></div><section class="comments -"><h2>NAME</h2><ol>
    <li><p>LINE</p></li><li><p>LONG</p></li></ol></section></article><footer><ul><li><a href=/4>NAME</a>
    </li></ul><p>LINE</p></footer>""",
    """<table class="layout"><tr><td class="menu"><a href=/1>NAME</a><br><a href=/2>NAME</a></td>
    <td class="text +"><h1>NAME</h1><p>LONG</p><p>LONG</p><table><tr><th>NAME</th><td>LINE</td></tr>
    </table></td><td class="banner"><p>LINE</p></td></tr></table>""",
    """<div class="header"><h2>NAME</h2><form class="search"><label>NAME</label><input></form></div>
    <div class="article-body +"><h1>LINE</h1><p>LONG</p><figure><img src=a><figcaption>LINE</figcaption>
    </figure><p>LONG <a href=/9>NAME</a> LINE</p><form class="newsletter -"><p>LINE</p><input>
    <button>NAME</button></form><p>LINE</p></div><div class="sidebar widget"><p>LINE</p>
    <p>LONG</p></div><div class="footer"><p>LINE</p></div>""",
    """<section class="promo banner"><p>LINE</p></section><section class="story +"><h1>LINE</h1>
    <h2>LINE</h2><p>LONG</p><pre>LINE</pre><p>LONG</p></section><section class="reader-comments">
    <article class="comment"><p>LONG</p></article><article class="comment"><p>LINE</p></article>
    </section><section class="subscribe"><form><p>LINE</p></form></section>""",
    """<div class="alert notice"><p>LINE</p></div><div class="page"><div class="main-text +"><h1>LINE</h1>
    <div>LONG</div><div>LONG</div><div>LINE</div></div><div class="right-column"><div class="ads">LINE
    </div><div class="popular"><ul><li><a href=/5>LINE</a></li><li><a href=/6>LINE</a></li></ul></div>
    </div></div><div class="copyright">LINE</div>""",
    """<body><h1 class="+">LINE</h1><p class="+">LONG</p><p class="+">LONG</p><p class="+">LINE</p>
    <div class="tags"><a href=/1>NAME</a></div><div id="disqus-comments"><p>LINE</p></div></body>""",
    """<header class="site-header"><h1>NAME</h1><p>LINE</p></header><main><div class="notice">LINE</div>
    <article class="+"><h1>LINE</h1><p>LINE</p><p>LINE</p><ol><li>LINE</li></ol><dl><dt>NAME</dt>
    <dd>LINE</dd></dl></article><div class="related"><h2>NAME</h2><p>LINE</p><a href=/1>LINE</a></div></main>
    <footer class="site-footer"><p>LONG</p></footer>""",
    """<nav><a href=/1>NAME</a></nav><article class="+"><h1>LINE</h1><p>LONG</p><p>LONG</p><h2>NAME</h2>
    <ul>SOURCES</ul></article><footer>LINE</footer>""",
    """<div class="menu"><ul><li><a href=/1>NAME</a></li></ul></div><div class="content +"><h1>NAME</h1>
    <p>LONG</p><ol class="references">SOURCES</ol></div><div class="sidebar"><ul>SOURCES</ul></div>""",
    """<div id="top"><a href=/1>NAME</a></div><div id="main-content" class="+"><h2>LINE</h2><p>LONG</p>
    <p>LINE</p><h4>NAME</h4><ul>SOURCES</ul><p>LONG</p><ul>SOURCES</ul></div><div id="bottom">LINE</div>""",
    """<p class="+">LONG</p>""", """<html><body class="+"><p>LONG</p></body></html>""",
    """<html><body class="+"><h1>NAME</h1>LONG<br><br>LONG</body></html>""",
    """<div class="+"><p>LONG</p><p>LONG</p></div>""", """<body class="+">LONG</body>""",
    """<body class="+">LINE</body>""",
]
SOURCES = "<li><a href=/s>LINE</a></li>" * 8
PAGES = [p.replace("SOURCES", SOURCES).replace("LONG", LONG).replace("LINE", LINE).replace("NAME", NAME) for p in _PAGES]
