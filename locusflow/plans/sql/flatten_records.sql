WITH members AS (
    SELECT *, [
        if(json_type(member) = 'ARRAY', member ->> '$[*]', [member ->> '$'])
        FOR member IN json_extract(
            if(error IS NULL, record, NULL),
            ['$.source.ancestry', '$.typing.A', '$.typing.B', '$.typing.C']
        )
    ] AS m
    FROM response_documents
)
SELECT fetch_id, cellid, error, m[1][1] AS ancestry, m[2][1] AS hla_a_1, m[2][2] AS hla_a_2,
    m[3][1] AS hla_b_1, m[3][2] AS hla_b_2, m[4][1] AS hla_c_1, m[4][2] AS hla_c_2
FROM members
