-- Clause QA examples of the main corpus, the first fifth by seeded MD5 order held out for validation.
WITH q AS (
  SELECT a.article_id, i AS para_pos, j AS qa_pos, a.paragraphs[i + 1].context AS context,
         a.paragraphs[i + 1].qas[j + 1] AS qa
  FROM (SELECT *, unnest(range(len(paragraphs))) AS i FROM corpus_articles WHERE starts_with(source_file, 'main/')) a,
       (SELECT unnest(range(len(a.paragraphs[i + 1].qas))) AS j)
),
ex AS (
  SELECT article_id, CAST(para_pos AS INTEGER) AS para_pos, CAST(qa_pos AS INTEGER) AS qa_pos, qa.question AS question,
         context, coalesce(qa.is_impossible, coalesce(len(qa.answers), 0) = 0) AS impossible, qa.answers AS answers
  FROM q WHERE len(list_filter(['Governing Law', 'Termination For Convenience', 'Non-Compete', 'Change Of Control', 'Assignment', 'Indemnification', 'Limitation Of Liability', 'Intellectual Property Ownership'], lambda c: contains(lower(qa.question), lower(c)))) > 0
),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY md5('42:' || article_id || ':' || para_pos || ':' || qa_pos),
                                        article_id, para_pos, qa_pos) AS rk
  FROM ex
),
examples AS (
  SELECT article_id, para_pos, qa_pos, question, context,
         CASE WHEN impossible THEN []::VARCHAR[] ELSE list_transform(answers, lambda a: a.text) END AS answer_texts,
         CASE WHEN impossible THEN []::INTEGER[] ELSE list_transform(answers, lambda a: a.answer_start) END AS answer_starts,
         CASE WHEN rk <= ceil(0.2 * (SELECT count(*) FROM ex)) THEN 'validation' ELSE 'train' END AS split
  FROM ranked
)
SELECT * FROM examples
