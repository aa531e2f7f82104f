"""Synthetic HTML pages in common site layouts. Each page's main content is `TITLE` followed by `PARAGRAPHS`."""

from tests.llm.corpora import prose

TITLE = "How the harbour was built"
PARAGRAPHS = [
    " ".join(prose(f"paragraph {index}", num_words).split())
    for index, num_words in enumerate((60, 25, 45))
]
ARTICLE = " ".join([TITLE, *PARAGRAPHS])

_ONE, _TWO, _THREE = (f"<p>{text}</p>" for text in PARAGRAPHS)
_TEXT = _ONE + _TWO + _THREE
_H1 = f"<h1>{TITLE}</h1>"
_OTHER = " ".join(prose("other", 40).split())
_SHORT = " ".join(prose("short", 12).split())
_LINKS = (
    "<ul><li><a>Home</a></li><li><a>World news</a></li><li><a>About us</a></li></ul>"
)
_TOP = f"<header><a>The Daily</a><nav>{_LINKS}</nav></header>"
_END = "<footer><p>All rights reserved</p></footer>"

SITES = {
    "blog": f"""<div id=page class="site hfeed"><a class="skip-link screen-reader-text">Skip to content</a>
        <header id=masthead class=site-header><div class=site-branding><p class=site-title><a>The Daily</a></p>
        <p class=site-description>Just another site</p></div><nav id=site-navigation>{_LINKS}</nav></header>
        <div id=content class=site-content><div id=primary class=content-area><main id=main class=site-main>
        <article id=post-42 class="post-42 post type-post status-publish hentry category-news tag-social tag-ads">
        <header class=entry-header><h1 class=entry-title>{TITLE}</h1></header><div class=entry-content>{_TEXT}</div>
        <footer class=entry-footer>Posted in <a>News</a></footer></article><div id=comments class=comments-area>
        <h2 class=comments-title>One thought on this</h2><ol class=comment-list><li class="comment even depth-1">
        <article class=comment-body><div class=comment-content><p>{_OTHER}</p></div></article></li></ol></div></main>
        </div><aside id=secondary class=widget-area><section class=widget><h2>Archive</h2>{_LINKS}</section></aside>
        </div>{_END}</div>""",
    "utility classes": f"""<div id=root><div class="flex min-h-screen flex-col bg-white">{_TOP}
        <main class="mx-auto max-w-3xl flex-1 px-4"><article class="prose lg:prose-xl dark:prose-invert">
        <h1 class="mb-4 text-3xl font-bold">{TITLE}</h1><div class="mt-6 space-y-4 leading-7 text-gray-700">
        {_TEXT.replace("<p>", '<p class="mb-4 text-base">')}</div></article></main>{_END}</div></div>""",
    "grid": f"""<div class="navbar navbar-expand-lg navbar-light">{_LINKS}</div><div class=container><div class=row>
        <div class="col-md-8 col-sm-12">{_H1}{_TEXT}</div><div class="col-md-4 sidebar"><div class=card>
        <div class=card-body><h5>About</h5><p>{_OTHER}</p></div></div></div></div></div>{_END}""",
    "wiki": f"""<div id=content class=wiki-body role=main><h1 id=firstHeading class=firstHeading>{TITLE}</h1>
        <div id=bodyContent><div id=wiki-content-text><div class=parser-output>{_ONE}
        <div id=toc class=toc role=navigation><h2>Contents</h2>{_LINKS}</div>{_TWO}{_THREE}</div></div></div></div>
        <div id=wiki-navigation><h2>Navigation menu</h2>{_LINKS}</div><div id=footer><p>{_SHORT}</p></div>""",
    "manual": f"""<div class=grid-for-nav><nav class=nav-side>{_LINKS}</nav><section class=nav-content-wrap>
        <div class=nav-content><div role=navigation>{_LINKS}</div><div role=main class=document>
        <div itemprop=articleBody><section id=how-the-harbour-was-built>{_H1}{_TEXT}</section></div></div>{_END}
        </div></section></div>""",
    "tables": f"""<table><tr><td colspan=2><a>Home</a> | <a>News</a> | <a>Contact</a></td></tr><tr><td>{_LINKS}</td>
        <td>{_H1}{_TEXT}</td></tr><tr><td colspan=2 class=footer>All rights reserved</td></tr></table>""",
    "news": f"""{_TOP}<main id=main-content><article class="story story--feature"><div class=story__header>
        <h1 class=story__headline>{TITLE}</h1></div><div class="story__share share-tools"><a>Share</a> <a>Mail</a></div>
        <div class=story__body>{_ONE}<div class="ad-slot ad-slot--inline"><span>Advertisement</span></div>{_TWO}
        <aside class=story__related><h3>Read more</h3>{_LINKS}</aside>{_THREE}</div></article></main>{_END}""",
    "a box for each paragraph": f"""{_TOP}<main><article>{_H1}
        {_TEXT.replace("<p>", '<div class="css-x1f9 text-block"><div><p>').replace("</p>", "</p></div></div>")}
        </article></main>{_END}""",
    "a title above the article": f"{_TOP}<main><div class=hero>{_H1}</div><article>{_TEXT}</article></main>{_END}",
    "sections": f"{_TOP}<main><section>{_H1}{_ONE}</section><section>{_TWO}{_THREE}</section></main>{_END}",
    "a section for an article": f"{_TOP}<section>{_H1}{_TEXT}</section>{_END}",
    "no wrapper": f"{_TOP}{_H1}{_TEXT}{_END}",
    "nothing else": _H1 + _TEXT,
    "a long discussion": f"""{_TOP}<div class=post>{_H1}{_TEXT}</div><div id=comments><h3>Forty replies</h3>
        {f"<div class=comment><div class=author><a>Kim</a></div><p>{_OTHER}</p></div>" * 40}</div>{_END}""",
    "a long discussion without a known name": f"""{_TOP}<article>{_H1}{_TEXT}</article><div class=reacties>
        {f"<div class=reactie><b>Kim</b><p>{_OTHER}</p></div>" * 40}</div>{_END}""",
    "a long menu": f"<div class=mega>{_LINKS * 30}</div><div class=content>{_H1}{_TEXT}</div><div>{_LINKS * 8}</div>",
    "cards": f"""{_TOP}<main><article>{_H1}{_TEXT}</article><section class=more-stories><h2>More stories</h2>
        {f"<article class=card><h3><a>Another story</a></h3><p>{_SHORT}</p></article>" * 6}</section></main>{_END}""",
    "consent first": f"""<div id=consent-sdk><div class=banner-group><h2>Your privacy</h2><p>{_OTHER}</p><p>{_OTHER}</p>
        <button>Accept</button></div></div>{_TOP}<div id=main><div class=text>{_H1}{_TEXT}</div></div>{_END}""",
    "a page builder": f"""{_TOP}<div class="builder builder-42"><section class="builder-section builder-top-section">
        <div class=builder-widget-wrap><div class="builder-element builder-widget builder-widget-heading">
        <div class=builder-widget-container>{_H1}</div></div><div class="builder-element builder-widget">
        <div class=builder-widget-container>{_TEXT}</div></div></div></section></div>{_END}""",
    "a post in a widget": f"""{_TOP}<div class="main section" id=main><div class="widget Blog" id=Blog1>
        <div class="blog-posts hfeed"><div class="post hentry"><h3 class="post-title entry-title">{TITLE}</h3>
        <div class="post-body entry-content">{"<br><br>".join(PARAGRAPHS)}</div><div class=post-footer>Posted by Kim
        </div></div><div class=comments id=comments><h4>One comment</h4><p>{_OTHER}</p></div></div></div></div>""",
    "a linked title": f"{_TOP}<article><h1><a>{TITLE}</a></h1>{_TEXT}</article>{_END}",
    "an article around main": f"{_TOP}<article><header>{_H1}</header><main>{_TEXT}</main></article>{_END}",
    "a newsletter": f"""{_TOP}<div class=single-post><article class="typography newsletter-post post">
        <div class=post-header>{_H1}</div><div class=available-content><div class="body markup">{_ONE}{_TWO}
        <div class=subscribe-widget><form><p>{_SHORT}</p><button>Join</button></form></div>{_THREE}</div></div>
        </article></div>{_END}""",
    "regions and fields": f"""{_TOP}<div class="region region-content"><div class="block block-system">
        <div class="node node--type-article">{_H1}<div class="field field--name-body field__item">{_TEXT}</div></div>
        </div></div><div class="region region-sidebar-first"><div class=block><p>{_OTHER}</p></div></div>{_END}""",
    "custom elements": f"<app-root>{_TOP}<app-story>{_H1}<rich-text>{_TEXT}</rich-text></app-story>{_END}</app-root>",
    "roles alone": f"""<div role=banner><a>The Daily</a></div><div role=navigation>{_LINKS}</div>
        <div role=main>{_H1}{_TEXT}</div><div role=complementary><p>{_OTHER}</p></div>
        <div role=contentinfo>{_SHORT}</div>""",
    "divisions for paragraphs": f"{_TOP}<article>{_H1}{_TEXT.replace('p>', 'div>')}</article>{_END}",
    "a sidebar first": f"{_TOP}<aside><p>{_OTHER}</p><p>{_OTHER}</p></aside><div class=page>{_H1}{_TEXT}</div>{_END}",
    "capital letters": f"<CENTER><A>Home</A> <A>Links</A></CENTER><HR><H1>{TITLE}</H1>{_TEXT}<HR><A>Back</A> <A>Top</A>",
    "comments in the article": f"""{_TOP}<article>{_H1}{_TEXT}<section class=comments><h2>Replies</h2>
        {f"<article><footer>Kim wrote</footer><p>{_OTHER}</p></article>" * 5}</section></article>{_END}""",
}
