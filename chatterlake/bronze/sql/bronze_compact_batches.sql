-- The author and text of every compacted record.
SELECT batch_id, record_index, chunk_index, source, run_day,
       CASE json_type(record, if(source = 'hackernews', 'by', 'user_name'))
           WHEN 'VARCHAR' THEN record ->> if(source = 'hackernews', 'by', 'user_name')
       END AS author,
       CASE json_type(record, 'text') WHEN 'VARCHAR' THEN record ->> 'text' END AS text
FROM ${compacted_records}
