-- Pearson r for every ordered pair of match statistics over pairwise-complete current matches.
WITH m AS (SELECT * EXCLUDE (id), id AS match_id FROM matches QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1)
SELECT 'fthg' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(fthg, fthg) >= 2 AND regr_sxx(fthg, fthg) > 0 AND regr_syy(fthg, fthg) > 0 THEN regr_sxy(fthg, fthg) / sqrt(regr_sxx(fthg, fthg) * regr_syy(fthg, fthg)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(fthg, ftag) >= 2 AND regr_sxx(fthg, ftag) > 0 AND regr_syy(fthg, ftag) > 0 THEN regr_sxy(fthg, ftag) / sqrt(regr_sxx(fthg, ftag) * regr_syy(fthg, ftag)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(fthg, hs) >= 2 AND regr_sxx(fthg, hs) > 0 AND regr_syy(fthg, hs) > 0 THEN regr_sxy(fthg, hs) / sqrt(regr_sxx(fthg, hs) * regr_syy(fthg, hs)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(fthg, as_) >= 2 AND regr_sxx(fthg, as_) > 0 AND regr_syy(fthg, as_) > 0 THEN regr_sxy(fthg, as_) / sqrt(regr_sxx(fthg, as_) * regr_syy(fthg, as_)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(fthg, hst) >= 2 AND regr_sxx(fthg, hst) > 0 AND regr_syy(fthg, hst) > 0 THEN regr_sxy(fthg, hst) / sqrt(regr_sxx(fthg, hst) * regr_syy(fthg, hst)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(fthg, ast) >= 2 AND regr_sxx(fthg, ast) > 0 AND regr_syy(fthg, ast) > 0 THEN regr_sxy(fthg, ast) / sqrt(regr_sxx(fthg, ast) * regr_syy(fthg, ast)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(fthg, hc) >= 2 AND regr_sxx(fthg, hc) > 0 AND regr_syy(fthg, hc) > 0 THEN regr_sxy(fthg, hc) / sqrt(regr_sxx(fthg, hc) * regr_syy(fthg, hc)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(fthg, ac) >= 2 AND regr_sxx(fthg, ac) > 0 AND regr_syy(fthg, ac) > 0 THEN regr_sxy(fthg, ac) / sqrt(regr_sxx(fthg, ac) * regr_syy(fthg, ac)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(fthg, hy) >= 2 AND regr_sxx(fthg, hy) > 0 AND regr_syy(fthg, hy) > 0 THEN regr_sxy(fthg, hy) / sqrt(regr_sxx(fthg, hy) * regr_syy(fthg, hy)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(fthg, ay) >= 2 AND regr_sxx(fthg, ay) > 0 AND regr_syy(fthg, ay) > 0 THEN regr_sxy(fthg, ay) / sqrt(regr_sxx(fthg, ay) * regr_syy(fthg, ay)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(fthg, b365h) >= 2 AND regr_sxx(fthg, b365h) > 0 AND regr_syy(fthg, b365h) > 0 THEN regr_sxy(fthg, b365h) / sqrt(regr_sxx(fthg, b365h) * regr_syy(fthg, b365h)) END AS r FROM m
UNION ALL SELECT 'fthg' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(fthg, b365a) >= 2 AND regr_sxx(fthg, b365a) > 0 AND regr_syy(fthg, b365a) > 0 THEN regr_sxy(fthg, b365a) / sqrt(regr_sxx(fthg, b365a) * regr_syy(fthg, b365a)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(ftag, fthg) >= 2 AND regr_sxx(ftag, fthg) > 0 AND regr_syy(ftag, fthg) > 0 THEN regr_sxy(ftag, fthg) / sqrt(regr_sxx(ftag, fthg) * regr_syy(ftag, fthg)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(ftag, ftag) >= 2 AND regr_sxx(ftag, ftag) > 0 AND regr_syy(ftag, ftag) > 0 THEN regr_sxy(ftag, ftag) / sqrt(regr_sxx(ftag, ftag) * regr_syy(ftag, ftag)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(ftag, hs) >= 2 AND regr_sxx(ftag, hs) > 0 AND regr_syy(ftag, hs) > 0 THEN regr_sxy(ftag, hs) / sqrt(regr_sxx(ftag, hs) * regr_syy(ftag, hs)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(ftag, as_) >= 2 AND regr_sxx(ftag, as_) > 0 AND regr_syy(ftag, as_) > 0 THEN regr_sxy(ftag, as_) / sqrt(regr_sxx(ftag, as_) * regr_syy(ftag, as_)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(ftag, hst) >= 2 AND regr_sxx(ftag, hst) > 0 AND regr_syy(ftag, hst) > 0 THEN regr_sxy(ftag, hst) / sqrt(regr_sxx(ftag, hst) * regr_syy(ftag, hst)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(ftag, ast) >= 2 AND regr_sxx(ftag, ast) > 0 AND regr_syy(ftag, ast) > 0 THEN regr_sxy(ftag, ast) / sqrt(regr_sxx(ftag, ast) * regr_syy(ftag, ast)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(ftag, hc) >= 2 AND regr_sxx(ftag, hc) > 0 AND regr_syy(ftag, hc) > 0 THEN regr_sxy(ftag, hc) / sqrt(regr_sxx(ftag, hc) * regr_syy(ftag, hc)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(ftag, ac) >= 2 AND regr_sxx(ftag, ac) > 0 AND regr_syy(ftag, ac) > 0 THEN regr_sxy(ftag, ac) / sqrt(regr_sxx(ftag, ac) * regr_syy(ftag, ac)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(ftag, hy) >= 2 AND regr_sxx(ftag, hy) > 0 AND regr_syy(ftag, hy) > 0 THEN regr_sxy(ftag, hy) / sqrt(regr_sxx(ftag, hy) * regr_syy(ftag, hy)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(ftag, ay) >= 2 AND regr_sxx(ftag, ay) > 0 AND regr_syy(ftag, ay) > 0 THEN regr_sxy(ftag, ay) / sqrt(regr_sxx(ftag, ay) * regr_syy(ftag, ay)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(ftag, b365h) >= 2 AND regr_sxx(ftag, b365h) > 0 AND regr_syy(ftag, b365h) > 0 THEN regr_sxy(ftag, b365h) / sqrt(regr_sxx(ftag, b365h) * regr_syy(ftag, b365h)) END AS r FROM m
UNION ALL SELECT 'ftag' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(ftag, b365a) >= 2 AND regr_sxx(ftag, b365a) > 0 AND regr_syy(ftag, b365a) > 0 THEN regr_sxy(ftag, b365a) / sqrt(regr_sxx(ftag, b365a) * regr_syy(ftag, b365a)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(hs, fthg) >= 2 AND regr_sxx(hs, fthg) > 0 AND regr_syy(hs, fthg) > 0 THEN regr_sxy(hs, fthg) / sqrt(regr_sxx(hs, fthg) * regr_syy(hs, fthg)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(hs, ftag) >= 2 AND regr_sxx(hs, ftag) > 0 AND regr_syy(hs, ftag) > 0 THEN regr_sxy(hs, ftag) / sqrt(regr_sxx(hs, ftag) * regr_syy(hs, ftag)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(hs, hs) >= 2 AND regr_sxx(hs, hs) > 0 AND regr_syy(hs, hs) > 0 THEN regr_sxy(hs, hs) / sqrt(regr_sxx(hs, hs) * regr_syy(hs, hs)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(hs, as_) >= 2 AND regr_sxx(hs, as_) > 0 AND regr_syy(hs, as_) > 0 THEN regr_sxy(hs, as_) / sqrt(regr_sxx(hs, as_) * regr_syy(hs, as_)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(hs, hst) >= 2 AND regr_sxx(hs, hst) > 0 AND regr_syy(hs, hst) > 0 THEN regr_sxy(hs, hst) / sqrt(regr_sxx(hs, hst) * regr_syy(hs, hst)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(hs, ast) >= 2 AND regr_sxx(hs, ast) > 0 AND regr_syy(hs, ast) > 0 THEN regr_sxy(hs, ast) / sqrt(regr_sxx(hs, ast) * regr_syy(hs, ast)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(hs, hc) >= 2 AND regr_sxx(hs, hc) > 0 AND regr_syy(hs, hc) > 0 THEN regr_sxy(hs, hc) / sqrt(regr_sxx(hs, hc) * regr_syy(hs, hc)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(hs, ac) >= 2 AND regr_sxx(hs, ac) > 0 AND regr_syy(hs, ac) > 0 THEN regr_sxy(hs, ac) / sqrt(regr_sxx(hs, ac) * regr_syy(hs, ac)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(hs, hy) >= 2 AND regr_sxx(hs, hy) > 0 AND regr_syy(hs, hy) > 0 THEN regr_sxy(hs, hy) / sqrt(regr_sxx(hs, hy) * regr_syy(hs, hy)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(hs, ay) >= 2 AND regr_sxx(hs, ay) > 0 AND regr_syy(hs, ay) > 0 THEN regr_sxy(hs, ay) / sqrt(regr_sxx(hs, ay) * regr_syy(hs, ay)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(hs, b365h) >= 2 AND regr_sxx(hs, b365h) > 0 AND regr_syy(hs, b365h) > 0 THEN regr_sxy(hs, b365h) / sqrt(regr_sxx(hs, b365h) * regr_syy(hs, b365h)) END AS r FROM m
UNION ALL SELECT 'hs' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(hs, b365a) >= 2 AND regr_sxx(hs, b365a) > 0 AND regr_syy(hs, b365a) > 0 THEN regr_sxy(hs, b365a) / sqrt(regr_sxx(hs, b365a) * regr_syy(hs, b365a)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(as_, fthg) >= 2 AND regr_sxx(as_, fthg) > 0 AND regr_syy(as_, fthg) > 0 THEN regr_sxy(as_, fthg) / sqrt(regr_sxx(as_, fthg) * regr_syy(as_, fthg)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(as_, ftag) >= 2 AND regr_sxx(as_, ftag) > 0 AND regr_syy(as_, ftag) > 0 THEN regr_sxy(as_, ftag) / sqrt(regr_sxx(as_, ftag) * regr_syy(as_, ftag)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(as_, hs) >= 2 AND regr_sxx(as_, hs) > 0 AND regr_syy(as_, hs) > 0 THEN regr_sxy(as_, hs) / sqrt(regr_sxx(as_, hs) * regr_syy(as_, hs)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(as_, as_) >= 2 AND regr_sxx(as_, as_) > 0 AND regr_syy(as_, as_) > 0 THEN regr_sxy(as_, as_) / sqrt(regr_sxx(as_, as_) * regr_syy(as_, as_)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(as_, hst) >= 2 AND regr_sxx(as_, hst) > 0 AND regr_syy(as_, hst) > 0 THEN regr_sxy(as_, hst) / sqrt(regr_sxx(as_, hst) * regr_syy(as_, hst)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(as_, ast) >= 2 AND regr_sxx(as_, ast) > 0 AND regr_syy(as_, ast) > 0 THEN regr_sxy(as_, ast) / sqrt(regr_sxx(as_, ast) * regr_syy(as_, ast)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(as_, hc) >= 2 AND regr_sxx(as_, hc) > 0 AND regr_syy(as_, hc) > 0 THEN regr_sxy(as_, hc) / sqrt(regr_sxx(as_, hc) * regr_syy(as_, hc)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(as_, ac) >= 2 AND regr_sxx(as_, ac) > 0 AND regr_syy(as_, ac) > 0 THEN regr_sxy(as_, ac) / sqrt(regr_sxx(as_, ac) * regr_syy(as_, ac)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(as_, hy) >= 2 AND regr_sxx(as_, hy) > 0 AND regr_syy(as_, hy) > 0 THEN regr_sxy(as_, hy) / sqrt(regr_sxx(as_, hy) * regr_syy(as_, hy)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(as_, ay) >= 2 AND regr_sxx(as_, ay) > 0 AND regr_syy(as_, ay) > 0 THEN regr_sxy(as_, ay) / sqrt(regr_sxx(as_, ay) * regr_syy(as_, ay)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(as_, b365h) >= 2 AND regr_sxx(as_, b365h) > 0 AND regr_syy(as_, b365h) > 0 THEN regr_sxy(as_, b365h) / sqrt(regr_sxx(as_, b365h) * regr_syy(as_, b365h)) END AS r FROM m
UNION ALL SELECT 'as_' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(as_, b365a) >= 2 AND regr_sxx(as_, b365a) > 0 AND regr_syy(as_, b365a) > 0 THEN regr_sxy(as_, b365a) / sqrt(regr_sxx(as_, b365a) * regr_syy(as_, b365a)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(hst, fthg) >= 2 AND regr_sxx(hst, fthg) > 0 AND regr_syy(hst, fthg) > 0 THEN regr_sxy(hst, fthg) / sqrt(regr_sxx(hst, fthg) * regr_syy(hst, fthg)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(hst, ftag) >= 2 AND regr_sxx(hst, ftag) > 0 AND regr_syy(hst, ftag) > 0 THEN regr_sxy(hst, ftag) / sqrt(regr_sxx(hst, ftag) * regr_syy(hst, ftag)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(hst, hs) >= 2 AND regr_sxx(hst, hs) > 0 AND regr_syy(hst, hs) > 0 THEN regr_sxy(hst, hs) / sqrt(regr_sxx(hst, hs) * regr_syy(hst, hs)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(hst, as_) >= 2 AND regr_sxx(hst, as_) > 0 AND regr_syy(hst, as_) > 0 THEN regr_sxy(hst, as_) / sqrt(regr_sxx(hst, as_) * regr_syy(hst, as_)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(hst, hst) >= 2 AND regr_sxx(hst, hst) > 0 AND regr_syy(hst, hst) > 0 THEN regr_sxy(hst, hst) / sqrt(regr_sxx(hst, hst) * regr_syy(hst, hst)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(hst, ast) >= 2 AND regr_sxx(hst, ast) > 0 AND regr_syy(hst, ast) > 0 THEN regr_sxy(hst, ast) / sqrt(regr_sxx(hst, ast) * regr_syy(hst, ast)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(hst, hc) >= 2 AND regr_sxx(hst, hc) > 0 AND regr_syy(hst, hc) > 0 THEN regr_sxy(hst, hc) / sqrt(regr_sxx(hst, hc) * regr_syy(hst, hc)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(hst, ac) >= 2 AND regr_sxx(hst, ac) > 0 AND regr_syy(hst, ac) > 0 THEN regr_sxy(hst, ac) / sqrt(regr_sxx(hst, ac) * regr_syy(hst, ac)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(hst, hy) >= 2 AND regr_sxx(hst, hy) > 0 AND regr_syy(hst, hy) > 0 THEN regr_sxy(hst, hy) / sqrt(regr_sxx(hst, hy) * regr_syy(hst, hy)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(hst, ay) >= 2 AND regr_sxx(hst, ay) > 0 AND regr_syy(hst, ay) > 0 THEN regr_sxy(hst, ay) / sqrt(regr_sxx(hst, ay) * regr_syy(hst, ay)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(hst, b365h) >= 2 AND regr_sxx(hst, b365h) > 0 AND regr_syy(hst, b365h) > 0 THEN regr_sxy(hst, b365h) / sqrt(regr_sxx(hst, b365h) * regr_syy(hst, b365h)) END AS r FROM m
UNION ALL SELECT 'hst' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(hst, b365a) >= 2 AND regr_sxx(hst, b365a) > 0 AND regr_syy(hst, b365a) > 0 THEN regr_sxy(hst, b365a) / sqrt(regr_sxx(hst, b365a) * regr_syy(hst, b365a)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(ast, fthg) >= 2 AND regr_sxx(ast, fthg) > 0 AND regr_syy(ast, fthg) > 0 THEN regr_sxy(ast, fthg) / sqrt(regr_sxx(ast, fthg) * regr_syy(ast, fthg)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(ast, ftag) >= 2 AND regr_sxx(ast, ftag) > 0 AND regr_syy(ast, ftag) > 0 THEN regr_sxy(ast, ftag) / sqrt(regr_sxx(ast, ftag) * regr_syy(ast, ftag)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(ast, hs) >= 2 AND regr_sxx(ast, hs) > 0 AND regr_syy(ast, hs) > 0 THEN regr_sxy(ast, hs) / sqrt(regr_sxx(ast, hs) * regr_syy(ast, hs)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(ast, as_) >= 2 AND regr_sxx(ast, as_) > 0 AND regr_syy(ast, as_) > 0 THEN regr_sxy(ast, as_) / sqrt(regr_sxx(ast, as_) * regr_syy(ast, as_)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(ast, hst) >= 2 AND regr_sxx(ast, hst) > 0 AND regr_syy(ast, hst) > 0 THEN regr_sxy(ast, hst) / sqrt(regr_sxx(ast, hst) * regr_syy(ast, hst)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(ast, ast) >= 2 AND regr_sxx(ast, ast) > 0 AND regr_syy(ast, ast) > 0 THEN regr_sxy(ast, ast) / sqrt(regr_sxx(ast, ast) * regr_syy(ast, ast)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(ast, hc) >= 2 AND regr_sxx(ast, hc) > 0 AND regr_syy(ast, hc) > 0 THEN regr_sxy(ast, hc) / sqrt(regr_sxx(ast, hc) * regr_syy(ast, hc)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(ast, ac) >= 2 AND regr_sxx(ast, ac) > 0 AND regr_syy(ast, ac) > 0 THEN regr_sxy(ast, ac) / sqrt(regr_sxx(ast, ac) * regr_syy(ast, ac)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(ast, hy) >= 2 AND regr_sxx(ast, hy) > 0 AND regr_syy(ast, hy) > 0 THEN regr_sxy(ast, hy) / sqrt(regr_sxx(ast, hy) * regr_syy(ast, hy)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(ast, ay) >= 2 AND regr_sxx(ast, ay) > 0 AND regr_syy(ast, ay) > 0 THEN regr_sxy(ast, ay) / sqrt(regr_sxx(ast, ay) * regr_syy(ast, ay)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(ast, b365h) >= 2 AND regr_sxx(ast, b365h) > 0 AND regr_syy(ast, b365h) > 0 THEN regr_sxy(ast, b365h) / sqrt(regr_sxx(ast, b365h) * regr_syy(ast, b365h)) END AS r FROM m
UNION ALL SELECT 'ast' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(ast, b365a) >= 2 AND regr_sxx(ast, b365a) > 0 AND regr_syy(ast, b365a) > 0 THEN regr_sxy(ast, b365a) / sqrt(regr_sxx(ast, b365a) * regr_syy(ast, b365a)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(hc, fthg) >= 2 AND regr_sxx(hc, fthg) > 0 AND regr_syy(hc, fthg) > 0 THEN regr_sxy(hc, fthg) / sqrt(regr_sxx(hc, fthg) * regr_syy(hc, fthg)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(hc, ftag) >= 2 AND regr_sxx(hc, ftag) > 0 AND regr_syy(hc, ftag) > 0 THEN regr_sxy(hc, ftag) / sqrt(regr_sxx(hc, ftag) * regr_syy(hc, ftag)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(hc, hs) >= 2 AND regr_sxx(hc, hs) > 0 AND regr_syy(hc, hs) > 0 THEN regr_sxy(hc, hs) / sqrt(regr_sxx(hc, hs) * regr_syy(hc, hs)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(hc, as_) >= 2 AND regr_sxx(hc, as_) > 0 AND regr_syy(hc, as_) > 0 THEN regr_sxy(hc, as_) / sqrt(regr_sxx(hc, as_) * regr_syy(hc, as_)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(hc, hst) >= 2 AND regr_sxx(hc, hst) > 0 AND regr_syy(hc, hst) > 0 THEN regr_sxy(hc, hst) / sqrt(regr_sxx(hc, hst) * regr_syy(hc, hst)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(hc, ast) >= 2 AND regr_sxx(hc, ast) > 0 AND regr_syy(hc, ast) > 0 THEN regr_sxy(hc, ast) / sqrt(regr_sxx(hc, ast) * regr_syy(hc, ast)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(hc, hc) >= 2 AND regr_sxx(hc, hc) > 0 AND regr_syy(hc, hc) > 0 THEN regr_sxy(hc, hc) / sqrt(regr_sxx(hc, hc) * regr_syy(hc, hc)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(hc, ac) >= 2 AND regr_sxx(hc, ac) > 0 AND regr_syy(hc, ac) > 0 THEN regr_sxy(hc, ac) / sqrt(regr_sxx(hc, ac) * regr_syy(hc, ac)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(hc, hy) >= 2 AND regr_sxx(hc, hy) > 0 AND regr_syy(hc, hy) > 0 THEN regr_sxy(hc, hy) / sqrt(regr_sxx(hc, hy) * regr_syy(hc, hy)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(hc, ay) >= 2 AND regr_sxx(hc, ay) > 0 AND regr_syy(hc, ay) > 0 THEN regr_sxy(hc, ay) / sqrt(regr_sxx(hc, ay) * regr_syy(hc, ay)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(hc, b365h) >= 2 AND regr_sxx(hc, b365h) > 0 AND regr_syy(hc, b365h) > 0 THEN regr_sxy(hc, b365h) / sqrt(regr_sxx(hc, b365h) * regr_syy(hc, b365h)) END AS r FROM m
UNION ALL SELECT 'hc' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(hc, b365a) >= 2 AND regr_sxx(hc, b365a) > 0 AND regr_syy(hc, b365a) > 0 THEN regr_sxy(hc, b365a) / sqrt(regr_sxx(hc, b365a) * regr_syy(hc, b365a)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(ac, fthg) >= 2 AND regr_sxx(ac, fthg) > 0 AND regr_syy(ac, fthg) > 0 THEN regr_sxy(ac, fthg) / sqrt(regr_sxx(ac, fthg) * regr_syy(ac, fthg)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(ac, ftag) >= 2 AND regr_sxx(ac, ftag) > 0 AND regr_syy(ac, ftag) > 0 THEN regr_sxy(ac, ftag) / sqrt(regr_sxx(ac, ftag) * regr_syy(ac, ftag)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(ac, hs) >= 2 AND regr_sxx(ac, hs) > 0 AND regr_syy(ac, hs) > 0 THEN regr_sxy(ac, hs) / sqrt(regr_sxx(ac, hs) * regr_syy(ac, hs)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(ac, as_) >= 2 AND regr_sxx(ac, as_) > 0 AND regr_syy(ac, as_) > 0 THEN regr_sxy(ac, as_) / sqrt(regr_sxx(ac, as_) * regr_syy(ac, as_)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(ac, hst) >= 2 AND regr_sxx(ac, hst) > 0 AND regr_syy(ac, hst) > 0 THEN regr_sxy(ac, hst) / sqrt(regr_sxx(ac, hst) * regr_syy(ac, hst)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(ac, ast) >= 2 AND regr_sxx(ac, ast) > 0 AND regr_syy(ac, ast) > 0 THEN regr_sxy(ac, ast) / sqrt(regr_sxx(ac, ast) * regr_syy(ac, ast)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(ac, hc) >= 2 AND regr_sxx(ac, hc) > 0 AND regr_syy(ac, hc) > 0 THEN regr_sxy(ac, hc) / sqrt(regr_sxx(ac, hc) * regr_syy(ac, hc)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(ac, ac) >= 2 AND regr_sxx(ac, ac) > 0 AND regr_syy(ac, ac) > 0 THEN regr_sxy(ac, ac) / sqrt(regr_sxx(ac, ac) * regr_syy(ac, ac)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(ac, hy) >= 2 AND regr_sxx(ac, hy) > 0 AND regr_syy(ac, hy) > 0 THEN regr_sxy(ac, hy) / sqrt(regr_sxx(ac, hy) * regr_syy(ac, hy)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(ac, ay) >= 2 AND regr_sxx(ac, ay) > 0 AND regr_syy(ac, ay) > 0 THEN regr_sxy(ac, ay) / sqrt(regr_sxx(ac, ay) * regr_syy(ac, ay)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(ac, b365h) >= 2 AND regr_sxx(ac, b365h) > 0 AND regr_syy(ac, b365h) > 0 THEN regr_sxy(ac, b365h) / sqrt(regr_sxx(ac, b365h) * regr_syy(ac, b365h)) END AS r FROM m
UNION ALL SELECT 'ac' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(ac, b365a) >= 2 AND regr_sxx(ac, b365a) > 0 AND regr_syy(ac, b365a) > 0 THEN regr_sxy(ac, b365a) / sqrt(regr_sxx(ac, b365a) * regr_syy(ac, b365a)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(hy, fthg) >= 2 AND regr_sxx(hy, fthg) > 0 AND regr_syy(hy, fthg) > 0 THEN regr_sxy(hy, fthg) / sqrt(regr_sxx(hy, fthg) * regr_syy(hy, fthg)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(hy, ftag) >= 2 AND regr_sxx(hy, ftag) > 0 AND regr_syy(hy, ftag) > 0 THEN regr_sxy(hy, ftag) / sqrt(regr_sxx(hy, ftag) * regr_syy(hy, ftag)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(hy, hs) >= 2 AND regr_sxx(hy, hs) > 0 AND regr_syy(hy, hs) > 0 THEN regr_sxy(hy, hs) / sqrt(regr_sxx(hy, hs) * regr_syy(hy, hs)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(hy, as_) >= 2 AND regr_sxx(hy, as_) > 0 AND regr_syy(hy, as_) > 0 THEN regr_sxy(hy, as_) / sqrt(regr_sxx(hy, as_) * regr_syy(hy, as_)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(hy, hst) >= 2 AND regr_sxx(hy, hst) > 0 AND regr_syy(hy, hst) > 0 THEN regr_sxy(hy, hst) / sqrt(regr_sxx(hy, hst) * regr_syy(hy, hst)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(hy, ast) >= 2 AND regr_sxx(hy, ast) > 0 AND regr_syy(hy, ast) > 0 THEN regr_sxy(hy, ast) / sqrt(regr_sxx(hy, ast) * regr_syy(hy, ast)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(hy, hc) >= 2 AND regr_sxx(hy, hc) > 0 AND regr_syy(hy, hc) > 0 THEN regr_sxy(hy, hc) / sqrt(regr_sxx(hy, hc) * regr_syy(hy, hc)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(hy, ac) >= 2 AND regr_sxx(hy, ac) > 0 AND regr_syy(hy, ac) > 0 THEN regr_sxy(hy, ac) / sqrt(regr_sxx(hy, ac) * regr_syy(hy, ac)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(hy, hy) >= 2 AND regr_sxx(hy, hy) > 0 AND regr_syy(hy, hy) > 0 THEN regr_sxy(hy, hy) / sqrt(regr_sxx(hy, hy) * regr_syy(hy, hy)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(hy, ay) >= 2 AND regr_sxx(hy, ay) > 0 AND regr_syy(hy, ay) > 0 THEN regr_sxy(hy, ay) / sqrt(regr_sxx(hy, ay) * regr_syy(hy, ay)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(hy, b365h) >= 2 AND regr_sxx(hy, b365h) > 0 AND regr_syy(hy, b365h) > 0 THEN regr_sxy(hy, b365h) / sqrt(regr_sxx(hy, b365h) * regr_syy(hy, b365h)) END AS r FROM m
UNION ALL SELECT 'hy' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(hy, b365a) >= 2 AND regr_sxx(hy, b365a) > 0 AND regr_syy(hy, b365a) > 0 THEN regr_sxy(hy, b365a) / sqrt(regr_sxx(hy, b365a) * regr_syy(hy, b365a)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(ay, fthg) >= 2 AND regr_sxx(ay, fthg) > 0 AND regr_syy(ay, fthg) > 0 THEN regr_sxy(ay, fthg) / sqrt(regr_sxx(ay, fthg) * regr_syy(ay, fthg)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(ay, ftag) >= 2 AND regr_sxx(ay, ftag) > 0 AND regr_syy(ay, ftag) > 0 THEN regr_sxy(ay, ftag) / sqrt(regr_sxx(ay, ftag) * regr_syy(ay, ftag)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(ay, hs) >= 2 AND regr_sxx(ay, hs) > 0 AND regr_syy(ay, hs) > 0 THEN regr_sxy(ay, hs) / sqrt(regr_sxx(ay, hs) * regr_syy(ay, hs)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(ay, as_) >= 2 AND regr_sxx(ay, as_) > 0 AND regr_syy(ay, as_) > 0 THEN regr_sxy(ay, as_) / sqrt(regr_sxx(ay, as_) * regr_syy(ay, as_)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(ay, hst) >= 2 AND regr_sxx(ay, hst) > 0 AND regr_syy(ay, hst) > 0 THEN regr_sxy(ay, hst) / sqrt(regr_sxx(ay, hst) * regr_syy(ay, hst)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(ay, ast) >= 2 AND regr_sxx(ay, ast) > 0 AND regr_syy(ay, ast) > 0 THEN regr_sxy(ay, ast) / sqrt(regr_sxx(ay, ast) * regr_syy(ay, ast)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(ay, hc) >= 2 AND regr_sxx(ay, hc) > 0 AND regr_syy(ay, hc) > 0 THEN regr_sxy(ay, hc) / sqrt(regr_sxx(ay, hc) * regr_syy(ay, hc)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(ay, ac) >= 2 AND regr_sxx(ay, ac) > 0 AND regr_syy(ay, ac) > 0 THEN regr_sxy(ay, ac) / sqrt(regr_sxx(ay, ac) * regr_syy(ay, ac)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(ay, hy) >= 2 AND regr_sxx(ay, hy) > 0 AND regr_syy(ay, hy) > 0 THEN regr_sxy(ay, hy) / sqrt(regr_sxx(ay, hy) * regr_syy(ay, hy)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(ay, ay) >= 2 AND regr_sxx(ay, ay) > 0 AND regr_syy(ay, ay) > 0 THEN regr_sxy(ay, ay) / sqrt(regr_sxx(ay, ay) * regr_syy(ay, ay)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(ay, b365h) >= 2 AND regr_sxx(ay, b365h) > 0 AND regr_syy(ay, b365h) > 0 THEN regr_sxy(ay, b365h) / sqrt(regr_sxx(ay, b365h) * regr_syy(ay, b365h)) END AS r FROM m
UNION ALL SELECT 'ay' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(ay, b365a) >= 2 AND regr_sxx(ay, b365a) > 0 AND regr_syy(ay, b365a) > 0 THEN regr_sxy(ay, b365a) / sqrt(regr_sxx(ay, b365a) * regr_syy(ay, b365a)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(b365h, fthg) >= 2 AND regr_sxx(b365h, fthg) > 0 AND regr_syy(b365h, fthg) > 0 THEN regr_sxy(b365h, fthg) / sqrt(regr_sxx(b365h, fthg) * regr_syy(b365h, fthg)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(b365h, ftag) >= 2 AND regr_sxx(b365h, ftag) > 0 AND regr_syy(b365h, ftag) > 0 THEN regr_sxy(b365h, ftag) / sqrt(regr_sxx(b365h, ftag) * regr_syy(b365h, ftag)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(b365h, hs) >= 2 AND regr_sxx(b365h, hs) > 0 AND regr_syy(b365h, hs) > 0 THEN regr_sxy(b365h, hs) / sqrt(regr_sxx(b365h, hs) * regr_syy(b365h, hs)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(b365h, as_) >= 2 AND regr_sxx(b365h, as_) > 0 AND regr_syy(b365h, as_) > 0 THEN regr_sxy(b365h, as_) / sqrt(regr_sxx(b365h, as_) * regr_syy(b365h, as_)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(b365h, hst) >= 2 AND regr_sxx(b365h, hst) > 0 AND regr_syy(b365h, hst) > 0 THEN regr_sxy(b365h, hst) / sqrt(regr_sxx(b365h, hst) * regr_syy(b365h, hst)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(b365h, ast) >= 2 AND regr_sxx(b365h, ast) > 0 AND regr_syy(b365h, ast) > 0 THEN regr_sxy(b365h, ast) / sqrt(regr_sxx(b365h, ast) * regr_syy(b365h, ast)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(b365h, hc) >= 2 AND regr_sxx(b365h, hc) > 0 AND regr_syy(b365h, hc) > 0 THEN regr_sxy(b365h, hc) / sqrt(regr_sxx(b365h, hc) * regr_syy(b365h, hc)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(b365h, ac) >= 2 AND regr_sxx(b365h, ac) > 0 AND regr_syy(b365h, ac) > 0 THEN regr_sxy(b365h, ac) / sqrt(regr_sxx(b365h, ac) * regr_syy(b365h, ac)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(b365h, hy) >= 2 AND regr_sxx(b365h, hy) > 0 AND regr_syy(b365h, hy) > 0 THEN regr_sxy(b365h, hy) / sqrt(regr_sxx(b365h, hy) * regr_syy(b365h, hy)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(b365h, ay) >= 2 AND regr_sxx(b365h, ay) > 0 AND regr_syy(b365h, ay) > 0 THEN regr_sxy(b365h, ay) / sqrt(regr_sxx(b365h, ay) * regr_syy(b365h, ay)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(b365h, b365h) >= 2 AND regr_sxx(b365h, b365h) > 0 AND regr_syy(b365h, b365h) > 0 THEN regr_sxy(b365h, b365h) / sqrt(regr_sxx(b365h, b365h) * regr_syy(b365h, b365h)) END AS r FROM m
UNION ALL SELECT 'b365h' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(b365h, b365a) >= 2 AND regr_sxx(b365h, b365a) > 0 AND regr_syy(b365h, b365a) > 0 THEN regr_sxy(b365h, b365a) / sqrt(regr_sxx(b365h, b365a) * regr_syy(b365h, b365a)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'fthg' AS col_b, CASE WHEN regr_count(b365a, fthg) >= 2 AND regr_sxx(b365a, fthg) > 0 AND regr_syy(b365a, fthg) > 0 THEN regr_sxy(b365a, fthg) / sqrt(regr_sxx(b365a, fthg) * regr_syy(b365a, fthg)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'ftag' AS col_b, CASE WHEN regr_count(b365a, ftag) >= 2 AND regr_sxx(b365a, ftag) > 0 AND regr_syy(b365a, ftag) > 0 THEN regr_sxy(b365a, ftag) / sqrt(regr_sxx(b365a, ftag) * regr_syy(b365a, ftag)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'hs' AS col_b, CASE WHEN regr_count(b365a, hs) >= 2 AND regr_sxx(b365a, hs) > 0 AND regr_syy(b365a, hs) > 0 THEN regr_sxy(b365a, hs) / sqrt(regr_sxx(b365a, hs) * regr_syy(b365a, hs)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'as_' AS col_b, CASE WHEN regr_count(b365a, as_) >= 2 AND regr_sxx(b365a, as_) > 0 AND regr_syy(b365a, as_) > 0 THEN regr_sxy(b365a, as_) / sqrt(regr_sxx(b365a, as_) * regr_syy(b365a, as_)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'hst' AS col_b, CASE WHEN regr_count(b365a, hst) >= 2 AND regr_sxx(b365a, hst) > 0 AND regr_syy(b365a, hst) > 0 THEN regr_sxy(b365a, hst) / sqrt(regr_sxx(b365a, hst) * regr_syy(b365a, hst)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'ast' AS col_b, CASE WHEN regr_count(b365a, ast) >= 2 AND regr_sxx(b365a, ast) > 0 AND regr_syy(b365a, ast) > 0 THEN regr_sxy(b365a, ast) / sqrt(regr_sxx(b365a, ast) * regr_syy(b365a, ast)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'hc' AS col_b, CASE WHEN regr_count(b365a, hc) >= 2 AND regr_sxx(b365a, hc) > 0 AND regr_syy(b365a, hc) > 0 THEN regr_sxy(b365a, hc) / sqrt(regr_sxx(b365a, hc) * regr_syy(b365a, hc)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'ac' AS col_b, CASE WHEN regr_count(b365a, ac) >= 2 AND regr_sxx(b365a, ac) > 0 AND regr_syy(b365a, ac) > 0 THEN regr_sxy(b365a, ac) / sqrt(regr_sxx(b365a, ac) * regr_syy(b365a, ac)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'hy' AS col_b, CASE WHEN regr_count(b365a, hy) >= 2 AND regr_sxx(b365a, hy) > 0 AND regr_syy(b365a, hy) > 0 THEN regr_sxy(b365a, hy) / sqrt(regr_sxx(b365a, hy) * regr_syy(b365a, hy)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'ay' AS col_b, CASE WHEN regr_count(b365a, ay) >= 2 AND regr_sxx(b365a, ay) > 0 AND regr_syy(b365a, ay) > 0 THEN regr_sxy(b365a, ay) / sqrt(regr_sxx(b365a, ay) * regr_syy(b365a, ay)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'b365h' AS col_b, CASE WHEN regr_count(b365a, b365h) >= 2 AND regr_sxx(b365a, b365h) > 0 AND regr_syy(b365a, b365h) > 0 THEN regr_sxy(b365a, b365h) / sqrt(regr_sxx(b365a, b365h) * regr_syy(b365a, b365h)) END AS r FROM m
UNION ALL SELECT 'b365a' AS col_a, 'b365a' AS col_b, CASE WHEN regr_count(b365a, b365a) >= 2 AND regr_sxx(b365a, b365a) > 0 AND regr_syy(b365a, b365a) > 0 THEN regr_sxy(b365a, b365a) / sqrt(regr_sxx(b365a, b365a) * regr_syy(b365a, b365a)) END AS r FROM m
