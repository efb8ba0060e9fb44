-- An expression: the distinct keywords of the column "text". The long list holds the stop words.
list_distinct(list_filter(
    regexp_split_to_array(lower(text), '[^\p{L}\p{N}_]+'),
    lambda word: regexp_full_match(word, '[a-z]{2,}') AND word NOT IN (
        'a', 'an', 'and', 'are', 'at', 'be', 'been', 'but', 'by', 'can', 'could', 'did', 'do', 'does', 'for',
        'from', 'had', 'has', 'have', 'he', 'how', 'in', 'is', 'it', 'its', 'may', 'might', 'of', 'on', 'or',
        'she', 'should', 'that', 'the', 'they', 'this', 'to', 'was', 'we', 'were', 'what', 'when', 'where',
        'who', 'will', 'with', 'would')
))
