-- uses: ranked_descriptors
SELECT *
FROM ranked_descriptors
WHERE relevance >= 0.8 AND descriptor_rank <= 5
