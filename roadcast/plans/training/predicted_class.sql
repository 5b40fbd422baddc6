-- An expression: the class that the columns features and weights give, or null without weights.
CASE WHEN weights IS NOT NULL THEN [
    list_position(scores, list_max(scores)) - 1 FOR scores IN [[0.0::DOUBLE] || [
        list_reduce([features[j] * weights[k * len(features) + j] FOR j IN range(1, len(features) + 1)],
            lambda a, b: a + b)
        FOR k IN range(6)
    ]]
][1] END
