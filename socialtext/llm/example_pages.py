"""Labelled pages that the content weights are learned from by default.

All are invented. Each is the page's HTML and its main text, one line a block.
"""

EXAMPLE_PAGES = [
    ("""<html><head><title>Bees</title></head><body><header><a href="/">Daily Garden</a></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">Plants</a></li><li><a href="/c">Tools</a></li></ul></nav>
<main><article><h1>Why bees visit lavender</h1><p>Lavender flowers for many weeks and its nectar is easy to reach.</p>
<p>A <b>small</b> bed near a wall is enough, as <a href="/study">one study</a> shows.</p>
<ul><li>Plant in spring</li><li>Cut back in autumn</li></ul><p>Bees do the rest.</p></article>
<div><a href="/1">More on roses</a> <a href="/2">More on soil</a></div></main>
<div>All prices include tax</div><footer>Daily Garden, all rights reserved</footer></body></html>""",
     """Why bees visit lavender
Lavender flowers for many weeks and its nectar is easy to reach.
A small bed near a wall is enough, as one study shows.
Plant in spring
Cut back in autumn
Bees do the rest."""),
    ("""<html><body><div><a href="/">News</a> | <a href="/s">Sport</a> | <a href="/w">Weather</a></div>
<div><h1>Bridge reopens after repairs</h1><p>The old bridge carried its first cars again on Monday morning.</p>
<p>Workers replaced forty beams. The town paid half of the cost, the county the rest.</p><p>Traffic was light.</p></div>
<div><ul><li><a href="/x">Harbour</a></li><li><a href="/y">Airport</a></li><li><a href="/z">Rail</a></li></ul></div>
<div><a href="/t">Terms</a> <a href="/p">Privacy</a> <a href="/c">Contact</a></div></body></html>""",
     """Bridge reopens after repairs
The old bridge carried its first cars again on Monday morning.
Workers replaced forty beams. The town paid half of the cost, the county the rest.
Traffic was light."""),
    ("""<body><table><tr><td><a href="/">Index</a></td><td><a href="/n">Next</a></td></tr></table>
<h2>Making bread</h2><p>Mix flour, water, salt and yeast, and leave the dough to rest overnight.<br>
Bake it hot.</p><blockquote>Good bread needs time.</blockquote><ol><li>Mix</li><li>Rest</li><li>Bake</li></ol>
<p>Let the loaf cool before you cut it, or the crumb will stick to the knife.</p><hr>
<div><a href="/">Index</a> <a href="/n">Next</a></div><div>Visitors today</div></body>""",
     """Making bread
Mix flour, water, salt and yeast, and leave the dough to rest overnight.
Bake it hot.
Good bread needs time.
Mix
Rest
Bake
Let the loaf cool before you cut it, or the crumb will stick to the knife."""),
    ("""<body><div><span>Log in</span> <span>Help</span></div><article><header><h1>Night trains return</h1></header>
<section><h2>New lines</h2><p>Three cities will be linked by sleeper trains from next winter on.</p></section>
<section><h2>Prices</h2><p>Tickets cost about as much as a cheap hotel room.</p><div>Couchettes are cheaper still.</div>
</section><p><a href="/map">See the map of all lines</a></p></article><div>Top of page</div>
<div><a href="/q">Questions</a></div></body>""",
     """Night trains return
New lines
Three cities will be linked by sleeper trains from next winter on.
Prices
Tickets cost about as much as a cheap hotel room.
Couchettes are cheaper still.
See the map of all lines"""),
]
