WITH log AS (
    SELECT request_id, tenant_id, request_url, http_method = 'PUT' AS gives, string_split(request_url, '/') AS parts
    FROM api_requests WHERE tenant_id IS NOT NULL AND http_method IN ('PUT', 'DELETE')
), grants AS (
    SELECT tenant_id, parts[3] AS object_name, privilege, parts[5] AS grantee, arg_max(gives, request_id) AS holds
    FROM log JOIN (VALUES ('SELECT'), ('INSERT'), ('UPDATE'), ('DELETE'), ('RULE')) known(privilege)
      ON parts[4] IN (privilege, 'ALL')
    WHERE regexp_full_match(request_url, '/grants(/[^/]+){3}')
    GROUP BY ALL
), members AS (
    SELECT tenant_id, parts[3] AS grantee, parts[4] AS user_name, arg_max(gives, request_id) AS belongs
    FROM log WHERE regexp_full_match(request_url, '/members(/[^/]+){2}')
    GROUP BY ALL
), user_grants AS (
    SELECT *, grantee AS user_name FROM grants WHERE grantee <> 'PUBLIC' AND grantee NOT LIKE '@%'
), users AS (
    SELECT tenant_id, user_name FROM members UNION SELECT tenant_id, user_name FROM user_grants
), routes AS (
    SELECT tenant_id, user_name, object_name, privilege, 'direct' AS route FROM user_grants WHERE holds
    UNION ALL
    SELECT tenant_id, user_name, object_name, privilege, 'group'
    FROM grants JOIN members USING (tenant_id, grantee) WHERE holds AND belongs AND grantee LIKE '@%'
    UNION ALL
    SELECT tenant_id, user_name, object_name, privilege, 'public'
    FROM grants JOIN users USING (tenant_id) WHERE holds AND grantee = 'PUBLIC'
)
SELECT tenant_id, user_name, object_name, privilege, bool_or(route = 'direct') AS is_direct,
       bool_or(route = 'group') AS via_group, bool_or(route = 'public') AS via_public
FROM routes
GROUP BY ALL
