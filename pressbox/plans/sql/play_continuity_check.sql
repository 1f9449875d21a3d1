WITH checked AS (
    SELECT p.gid, p.pn,
           b.pn IS NOT NULL AS follows,
           p.inning IS NOT DISTINCT FROM b.inning AND p.top_bot IS NOT DISTINCT FROM b.top_bot
               AS same_half,
           NOT follows AND p.pn > 1 AS gap,
           follows AND p.outs_pre IS DISTINCT FROM if(same_half, b.outs_post, 0) AS outs,
           follows AND same_half AND (
               p.br1_pre IS DISTINCT FROM b.br1_post OR p.br2_pre IS DISTINCT FROM b.br2_post
               OR p.br3_pre IS DISTINCT FROM b.br3_post) AS runners,
           follows AND p.score_v::INT + p.score_h
               IS DISTINCT FROM b.score_v::INT + b.score_h + b.runs AS score
    FROM plays p LEFT JOIN plays b ON b.gid = p.gid AND b.pn = p.pn::INT - 1
)
SELECT gid, pn, 'gap' AS problem FROM checked WHERE gap
UNION SELECT gid, pn, 'outs' FROM checked WHERE outs
UNION SELECT gid, pn, 'runners' FROM checked WHERE runners
UNION SELECT gid, pn, 'score' FROM checked WHERE score
