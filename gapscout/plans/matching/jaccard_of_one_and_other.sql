-- An expression: the similarity of one.tokens and other.tokens, null if both are empty.
len(list_intersect(one.tokens, other.tokens)) / nullif(len(list_distinct(one.tokens || other.tokens)), 0)
