-- uses: review_term_counts, review_vocabulary
SELECT review_id, term, term_index,
       raw / sqrt(sum(raw * raw) OVER (PARTITION BY review_id)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw
      FROM review_term_counts JOIN review_vocabulary USING (term))
