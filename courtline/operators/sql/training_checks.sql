-- Pre-training guard with the default split and at least 20 games.
WITH o AS (SELECT count(*) AS games, count(DISTINCT label) AS classes FROM @game_outcomes@),
s AS (SELECT count(DISTINCT label) FILTER (WHERE NOT is_test) AS tr,
             count(DISTINCT label) FILTER (WHERE is_test) AS te FROM @split_games@),
c AS (SELECT games, classes,
             CASE WHEN classes >= 2 THEN tr ELSE 0 END AS train_classes,
             CASE WHEN classes >= 2 THEN te ELSE 0 END AS test_classes FROM o, s)
SELECT games, classes, train_classes::BIGINT AS train_classes, test_classes::BIGINT AS test_classes,
       reason IS NULL AS passed, reason FROM (
  SELECT *, CASE WHEN games < 20 THEN 'too_few_games' WHEN classes < 2 THEN 'one_class'
                 WHEN train_classes < 2 OR test_classes < 2 THEN 'split_missing_class' END AS reason
  FROM c)
