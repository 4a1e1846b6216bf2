WITH uses AS (
    SELECT doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS term
    FROM documents
), postings AS (
    SELECT doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY doc_id) AS length,
        count(*) OVER (PARTITION BY term) AS df,
        (SELECT count(*) FROM documents) AS n,
        (SELECT count(*) FROM uses) AS words
    FROM uses GROUP BY doc_id, term
), scores AS (
    SELECT q.doc_id AS query_id, d.doc_id, sum(
        q.tf * ln(1 + (d.n - d.df + 0.5) / (d.df + 0.5))
        * 2.2 * d.tf / (d.tf + 1.2 * (0.25 + 0.75 * d.length * d.n / d.words))
    ) AS score
    FROM postings q JOIN postings d USING (term)
    WHERE q.doc_id % 100 = 0
    GROUP BY q.doc_id, d.doc_id
)
SELECT query_id,
    CAST(row_number() OVER (PARTITION BY query_id ORDER BY round(score, 7) DESC, doc_id) AS INTEGER) AS rank,
    doc_id, score
FROM scores
QUALIFY rank <= 10
