-- The objects in `body` of the enclosing query, if it is one object or an array of objects.
SELECT CASE json_type(doc) WHEN 'OBJECT' THEN [doc]
            WHEN 'ARRAY' THEN if(list_has_all(['OBJECT'], json_type(doc, '$[*]')), json_extract(doc, '$[*]'), NULL)
       END AS items
FROM (SELECT try_cast(body AS JSON) AS doc)
