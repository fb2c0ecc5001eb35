SELECT line_id, lower(regexp_replace(value, '[^a-zA-Z ]', '', 'g')) AS normalized FROM corpus_lines
