"""A small labelled seed dataset for training the URL model.

All URLs are synthetic and use the reserved example domains. They illustrate typical naming patterns for each site
category. Add manually reviewed URLs to adapt the model to a real crawl.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Sites to exclude from a corpus, by category.
BLOCKED_URLS = {
    "gambling": """
        royalcasino.example.com/slots/jackpot             www.casino-bonus.example.net/de/freispiele
        lucky-slots.example.org/play/4471                 m.megaslots777.example.com/en/free-spins
        bet-now.example.net/odds/live                     www.sportbets.example.org/es/apuestas/90
        topbetting.example.com/tips/win-big               poker-kings.example.net/fr/bonus
        blog.pokerwin.example.org/real-money/             jackpot-city.example.com/casino/roulette
        www.roulette-bets.example.net/                    winbig-lotto.example.org/en/2210.html
        livecasino24.example.org/es/1873                  m.easybets.example.com/de/wetten
        vegas-casino.example.net/fr/jackpot/62            www.spinslots.example.com/es/bonus
        m.pokerroom.example.com/en/4906                   blog.betting-odds.example.net/de/183.html
        roulette-online.example.org/casino/               www.lotto-jackpot.example.net/winners
        bonus-spins.example.org/slots/7253                m.bigwin-bets.example.net/poker
    """,
    "drugs": """
        pills-direct.example.com/order/no-prescription    www.cheapmeds.example.net/en/diet-pills
        rx-pharma.example.org/buy/5120                    m.discount-pharmacy.example.com/fr/promo
        slimpills.example.net/miracle/weight-loss         blog.buy-steroids.example.org/de/shop
        www.meds4less.example.com/cheap-rx/               pharma-cheap.example.net/es/771.html
        bluepill-shop.example.org/buy-now                 sleeping-pills.example.com/en/3056
        www.canada-pharmacy.example.org/meds/             steroids-cheap.example.com/es/order
        m.dietpills.example.org/de/9384                   blog.no-prescription.example.net/rx/buy
        generic-meds.example.org/fr/pills                 www.pharmadeals.example.net/discount/146
    """,
    "adult": """
        xxx-tube.example.com/videos/hot                   www.adultcams.example.net/en/live
        freeporn.example.org/xxx/8832                     m.sexy-girls.example.com/de/cams
        hot-escorts.example.net/fr/adult                  blog.adult-dating.example.org/es/6641
        www.pornclips.example.com/                        nude-pics.example.net/gallery/sexy.html
        sexcams.example.org/en/chat/                      erotic-xxx.example.com/fr/419
        www.porntube.example.net/de/2837                  m.adultvideos.example.com/nude
        escort-girls.example.org/es/                      blog.erotic-cams.example.net/en/5574.html
        www.nudegirls.example.org/porn                    m.sex-dating.example.net/hot/908
    """,
    "advertising": """
        ads.clickserve.example.com/banner/728x90          adtracker.example.net/pixel.gif
        track.popads.example.org/click/99120              www.banner-ads.example.com/en/serve
        m.clicktrack.example.net/redirect/5508            pixel.adnetwork.example.org/de/track
        affiliate-clicks.example.com/go/7364              popunder.example.net/ads/es/
        adserver.example.org/fr/impression                tracking-beacon.example.com/collect
        www.adclick.example.net/tracker/                  m.popup-ads.example.com/es/6402
        blog.bannerserve.example.org/affiliate            clickpixel.example.com/en/beacon/37
        www.ad-network.example.net/fr/popads              trackserver.example.org/redirect
    """,
    "link spam": """
        linkfarm.example.com/backlinks/1044               www.buy-backlinks.example.net/en/seo
        seo-spam.example.org/keywords/cheap               blog.content-farm.example.com/de/3381.html
        autoblog-spinner.example.net/spun/9217            m.bulk-spammer.example.org/fr/mailer
        free-followers.example.com/es/get-now             www.click-farm.example.net/traffic/buy
        www.cheap-seo.example.org/backlinks/              spamlinks.example.net/es/4159
        m.buy-traffic.example.com/en/followers            blog.article-spinner.example.org/seo/862.html
        bulk-followers.example.net/de/buy                 www.spam-mailer.example.com/bulk
    """,
    "scams": """
        payday-loans.example.com/fast-cash                www.quickloans.example.net/en/no-credit-check
        easy-cash.example.org/get-rich/2764               m.free-money.example.com/de/claim
        prize-winner.example.net/claim/free-gift          blog.crypto-doubler.example.org/es/giveaway
        www.win-prizes.example.com/fr/8045                verify-account.example.net/secure/login
        secure-login-update.example.org/verify/password   free-giftcards.example.com/generator/
        www.cash-loans.example.org/es/payday              m.instant-loan.example.net/money/7031
        blog.get-rich-quick.example.com/crypto/           easymoney.example.net/fr/cash
        www.giveaway-prize.example.org/en/claim/594       crypto-giveaway.example.com/free.html
        m.account-verify.example.com/de/login             claim-gift.example.org/winner
    """,
    "piracy": """
        warez-zone.example.com/crack/keygen               www.free-cracks.example.net/en/serials
        torrent-pirate.example.org/download/6619          m.keygen-warez.example.com/de/full.html
        www.piratetorrents.example.net/fr/warez           blog.cracked-serials.example.org/keygen/
        free-torrent.example.com/es/3925                  m.warez-pirate.example.net/cracks
    """,
}

# Sites to keep, by category. Many have meaningless names, and some are hard negatives resembling a blocked term.
ALLOWED_URLS = {
    "news": """
        www.dailyherald.example.com/en/politics/4410      morning-post.example.net/world/election-results
        m.tageblatt.example.org/de/wirtschaft/982         www.lejournal.example.com/fr/culture/5731.html
        eldiario.example.net/es/deportes/                 blog.citydesk.example.org/local/council-budget
        weather-report.example.com/forecast/weekend       www.evening-gazette.example.net/
        m.radio-north.example.org/en/podcasts/207         sportsweekly.example.com/football/match-report
        www.science-today.example.net/space/8826          rundschau.example.org/de/1530
        www.valleynews.example.org/en/6173                m.weekly-times.example.com/opinion/letters
        blog.newsroom.example.net/fr/2059.html            coastal-tribune.example.com/business/
        www.noticias.example.org/es/mundo/8490            m.nachrichten.example.net/de/kultur
        financial-review.example.org/markets/317          www.courier-online.example.com/
    """,
    "learning": """
        www.state-university.example.org/physics/courses  library.example.com/catalogue/7712
        wiki.example.net/en/Photosynthesis                m.encyclopedia.example.org/es/historia/341
        www.dictionary.example.com/fr/alphabet            open-textbooks.example.net/algebra/chapter-3.html
        blog.mathnotes.example.org/proofs/primes          journal.example.com/articles/6054
        www.hochschule.example.net/de/studium/            museum.example.org/exhibitions/bronze-age
        m.language-school.example.com/en/grammar/19       archive.example.net/manuscripts/2948
        www.history-society.example.net/en/essays/        blog.chemistry-lab.example.com/experiments/7625
        m.college.example.org/admissions                  universidad.example.com/es/4038.html
        www.astronomy.example.org/fr/planetes             poetry-foundation.example.net/poems/951
        blog.teachers.example.net/de/5847                 www.research-institute.example.com/papers
    """,
    "public": """
        www.cityhall.example.org/services/permits         health-ministry.example.com/en/vaccines
        m.transit.example.net/timetable/line-4            www.mairie.example.org/fr/demarches/
        statistics-office.example.com/de/tabellen/3307    ayuntamiento.example.net/es/noticias/864.html
        www.childrens-hospital.example.org/visiting       blog.nationalparks.example.com/trails/9471
        foodbank.example.net/volunteer                    m.essex-council.example.org/en/5216
        www.parliament.example.net/en/debates/1396        m.fire-service.example.com/safety
        blog.water-authority.example.org/reports/         stadtwerke.example.net/de/8172.html
        www.consumer-advice.example.com/rights            charity-aid.example.org/fr/603
        m.family-clinic.example.net/es/citas              www.county-court.example.org/forms/2785
    """,
    "technology": """
        docs.example.com/en/reference/functions.html      developer.example.net/guides/getting-started
        forum.opensource.example.org/thread/7093          blog.databases.example.com/indexing-basics/
        www.hardware-review.example.net/de/laptops        code.example.org/projects/compiler/issues/128
        m.support.example.com/fr/printers/4685            www.robotics-club.example.net/es/proyectos
        standards.example.org/drafts/2371                 downloads.example.com/releases/notes
        www.linux-users.example.org/en/9518               m.webdesign.example.net/tutorials/
        blog.programming.example.org/de/3462.html         electronics-lab.example.com/circuits
        www.free-software.example.net/fr/licences         cloud-status.example.com/es/740
        blog.network-admin.example.net/servers            www.account-help.example.org/settings/6281
    """,
    "everyday": """
        www.home-cooking.example.com/recipes/lentil-soup  blog.gardening.example.net/en/roses/638
        m.travelguide.example.org/es/ciudades/            www.bookshop.example.com/novels/1952.html
        knitting-circle.example.net/patterns/winter       fahrradladen.example.org/de/werkstatt
        www.boulangerie.example.com/fr/pains              blog.birdwatcher.example.net/spring/7540
        m.furniture.example.org/tables/oak                chess-club.example.com/openings/3189
        www.orchestra.example.net/en/concerts             photo-diary.example.org/
        m.parenting.example.com/toddlers/8267             blog.hiking.example.net/de/alpen.html
        www.pet-care.example.org/en/cats/4874             m.cinema.example.net/fr/films
        blog.woodworking.example.com/joints/              organic-farm.example.org/harvest/159.html
        www.running-club.example.net/es/7306              m.board-games.example.com/reviews
        blog.weddings.example.org/de/2693                 art-gallery.example.net/paintings
        www.guitar-lessons.example.com/videos/825         real-estate.example.org/houses/
    """,
    "plain names": """
        www.velmora.example.com/en/2481                   blog.kastinel.example.net/de/9035
        m.orbanti.example.org/fr/716.html                 quillon.example.com/es/5392/
        www.nardewick.example.net/about                   blog.sulvane.example.org/en/6148
        m.tremolis.example.com/de/403                     ebberly.example.net/fr/8719
        www.hollinger.example.org/es/1264.html            blog.daxmere.example.com/posts/3957
        m.junipero.example.net/en/7806/                   wrenfield.example.org/contact
        www.zentaro.example.com/fr/4523                   blog.marlowen.example.net/es/275
        m.istrava.example.org/de/6930.html                corvath.example.com/en/1087
        www.pelgrin.example.net/                          blog.anselmo.example.org/fr/5861/
        m.rudhaven.example.com/es/9642                    yarrowby.example.net/de/3718
        www.brindell.example.org/de/8354                  blog.osmerra.example.com/es/
        m.fenwither.example.net/fr/1729                   lathorne.example.org/en/466.html
        www.gavriston.example.net/es/7018                 blog.imberly.example.org/de/2946
        m.norrendal.example.com/                          teshmont.example.com/fr/5183/
        www.aldreth.example.com/de/697                    blog.perrinot.example.net/en/3570
        m.ushanti.example.org/es/9261.html                kellingham.example.net/en/4805
    """,
}


def labelled_urls(spark: SparkSession) -> DataFrame:
    """Return the seed dataset with columns ``url``, ``verdict`` and ``kind`` (the site category)."""
    rows = [
        {"url": f"https://{url}", "verdict": verdict, "kind": category}
        for verdict, urls_by_category in (
            ("block", BLOCKED_URLS),
            ("allow", ALLOWED_URLS),
        )
        for category, urls in urls_by_category.items()
        for url in urls.split()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))
